-- uses: range_records
SELECT
    contract,
    max(day_records) AS totaldevices,
    max(day_devices) AS max_daily_devices,
    count(DISTINCT mac) AS devices
FROM (
    SELECT *, count(*) OVER one_day AS day_records, count(DISTINCT mac) OVER one_day AS day_devices
    FROM range_records
    WINDOW one_day AS (PARTITION BY contract, log_date)
)
GROUP BY contract
