-- uses: range_records
WITH days AS (
    SELECT
        contract,
        count(*) AS records,
        count(*) FILTER (received_at < TIMESTAMP '2022-04-21') AS on_time
    FROM range_records
    GROUP BY contract, log_date
)
SELECT
    contract,
    sum(records - on_time)::BIGINT AS late_records,
    (count(*) FILTER (on_time > 0))::INT AS activedays_before,
    count(*)::INT AS activedays_after,
    max(on_time) AS totaldevices_before,
    max(records) AS totaldevices_after,
    CASE WHEN activedays_before >= 20 THEN 'High' WHEN activedays_before >= 10 THEN 'Medium'
        WHEN activedays_before > 0 THEN 'Low' END AS level_before,
    CASE WHEN activedays_after >= 20 THEN 'High' WHEN activedays_after >= 10 THEN 'Medium'
        ELSE 'Low' END AS level_after
FROM days
GROUP BY contract
HAVING late_records > 0
