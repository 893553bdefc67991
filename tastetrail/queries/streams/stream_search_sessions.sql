WITH events AS (
    SELECT DISTINCT search_id, user_id, keyword, searched_at
    FROM search_log
    WHERE user_id IS NOT NULL AND searched_at IS NOT NULL
),
ordered AS (
    SELECT *, row_number() OVER history AS n,
        searched_at > lag(searched_at) OVER history + INTERVAL 30 MINUTES AS after_pause
    FROM events
    WINDOW history AS (PARTITION BY user_id ORDER BY searched_at, search_id, keyword NULLS LAST)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY n) AS session_no
    FROM ordered
)
SELECT
    user_id,
    min(searched_at) AS session_start,
    max(searched_at) AS session_end,
    count(*) AS searches,
    count(DISTINCT keyword) AS keyword_count,
    first(keyword ORDER BY n) AS first_keyword,
    last(keyword ORDER BY n) AS last_keyword
FROM numbered
GROUP BY user_id, session_no
