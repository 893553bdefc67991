-- uses: user_keyword_counts
SELECT
    *,
    (sum(searches) OVER (PARTITION BY period, user_id))::BIGINT AS total_searches,
    count(*) OVER (PARTITION BY period, user_id, searches) AS tied_keywords
FROM user_keyword_counts
QUALIFY row_number() OVER (PARTITION BY period, user_id ORDER BY searches DESC, keyword NULLS LAST) = 1
