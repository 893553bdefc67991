-- uses: categorize_apps
SELECT
    log_date,
    category,
    count(*) AS records,
    coalesce(sum(total_duration), 0)::BIGINT AS total_duration,
    count(*) FILTER (received_at::DATE > log_date + 1) AS late_records
FROM (SELECT DISTINCT * FROM categorize_apps)
GROUP BY ALL
