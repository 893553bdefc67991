-- uses: contract_days
WITH numbered AS (
    SELECT *, log_date - (row_number() OVER (PARTITION BY contract ORDER BY log_date))::INT AS run
    FROM contract_days
),
runs AS (
    SELECT contract, count(*) AS days, min(log_date) AS first_day, max(log_date) AS last_day,
        run - lag(run) OVER (PARTITION BY contract ORDER BY run) AS pause
    FROM numbered
    GROUP BY contract, run
)
SELECT
    contract,
    sum(days)::INT AS activedays,
    count(*)::INT AS streaks,
    max(days)::INT AS longest_streak,
    first(first_day ORDER BY days DESC, first_day) AS longest_start,
    coalesce(max(pause), 0)::INT AS longest_break,
    ((SELECT max(log_date) FROM content_log) - max(last_day))::INT AS days_silent
FROM runs
GROUP BY contract
