-- uses: range_records, app_categories
WITH both_ways AS (
    SELECT false AS once, * FROM range_records UNION ALL SELECT DISTINCT true, * FROM range_records
),
sums AS (
    SELECT
        once,
        contract,
        max(day_records) AS totaldevices,
        [
            coalesce(total, 0) FOR total IN [
                sum(total_duration) FILTER (place = 1), sum(total_duration) FILTER (place = 2),
                sum(total_duration) FILTER (place = 3), sum(total_duration) FILTER (place = 4),
                sum(total_duration) FILTER (place = 5)
            ]
        ] AS times
    FROM (SELECT *, count(*) OVER (PARTITION BY once, contract, log_date) AS day_records FROM both_ways)
    LEFT JOIN app_categories USING (app_name)
    GROUP BY once, contract
),
figures AS (
    SELECT DISTINCT once, contract, list_sum(times)::BIGINT AS total_duration, totaldevices,
        category AS favourite
    FROM sums JOIN app_categories ON place = list_position(times, list_max(times))
)
SELECT a.* EXCLUDE (once), b.total_duration AS total_duration_once,
    b.totaldevices AS totaldevices_once, b.favourite AS favourite_once
FROM figures AS a JOIN figures AS b ON a.contract = b.contract AND b.once AND NOT a.once
WHERE (a.total_duration, a.totaldevices, a.favourite) <> (b.total_duration, b.totaldevices, b.favourite)
