SELECT
    log_date,
    count(*) AS records,
    count(*) - count(DISTINCT record_id) AS repeated_rows,
    count(*) FILTER (contract IS NULL OR contract = '') AS no_contract,
    count(*) FILTER (mac IS NULL OR mac = '') AS no_mac,
    count(*) FILTER (app_name IS NULL OR app_name = '') AS no_app,
    count(*) FILTER (total_duration IS NULL) AS no_duration,
    count(*) FILTER (total_duration < 0) AS negative_duration,
    count(*) FILTER (total_duration > 86400) AS long_duration,
    count(*) FILTER (received_at::DATE > log_date + 1) AS late_rows
FROM content_log
GROUP BY log_date
