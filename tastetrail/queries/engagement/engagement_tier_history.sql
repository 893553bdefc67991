-- uses: contract_days
WITH lives AS (
    SELECT contract, list(log_date) AS visits, min(log_date) AS first_day,
        (SELECT max(log_date) FROM content_log) AS last_day
    FROM contract_days
    GROUP BY contract
),
calendar AS (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS today FROM lives),
graded AS (
    SELECT
        *,
        len([visit FOR visit IN visits IF visit BETWEEN today - 19 AND today]) AS active,
        CASE WHEN active >= 20 THEN 'High' WHEN active >= 10 THEN 'Medium' ELSE 'Low' END
            AS engagement_level
    FROM calendar
),
runs AS (
    SELECT *, today - (row_number() OVER same_level)::INT AS run
    FROM graded
    WINDOW same_level AS (PARTITION BY contract, engagement_level ORDER BY today)
)
SELECT contract, min(today) AS valid_from, max(today) AS valid_to, engagement_level,
    max(today) = last_day AS is_current
FROM runs
GROUP BY contract, engagement_level, run, last_day
