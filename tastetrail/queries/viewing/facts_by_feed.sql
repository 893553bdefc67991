-- uses: app_categories, range_records, scan_date_range
WITH records AS (
    SELECT 'log' AS feed, contract, log_date, app_name, total_duration FROM range_records
    UNION ALL
    SELECT 'files', contract, log_date, app_name, total_duration FROM scan_date_range
    WHERE contract IS NOT NULL
),
totals AS (
    SELECT
        feed,
        contract,
        coalesce(sum(total_duration) FILTER (place = 1), 0)::BIGINT AS giai_tri,
        coalesce(sum(total_duration) FILTER (place = 2), 0)::BIGINT AS phim_truyen,
        coalesce(sum(total_duration) FILTER (place = 3), 0)::BIGINT AS thieu_nhi,
        coalesce(sum(total_duration) FILTER (place = 4), 0)::BIGINT AS the_thao,
        coalesce(sum(total_duration) FILTER (place = 5), 0)::BIGINT AS truyen_hinh,
        max(day_records) AS totaldevices,
        count(DISTINCT log_date)::INT AS activedays
    FROM (SELECT *, count(*) OVER (PARTITION BY feed, contract, log_date) AS day_records FROM records)
    LEFT JOIN app_categories USING (app_name)
    GROUP BY feed, contract
),
listed AS (
    SELECT
        *,
        [giai_tri, phim_truyen, thieu_nhi, the_thao, truyen_hinh] AS sums,
        ['Giải Trí', 'Phim Truyện', 'Thiếu Nhi', 'Thể Thao', 'Truyền Hình'] AS names,
        [names[n] FOR n IN range(1, 6) IF sums[n] > 0] AS liked
    FROM totals
)
SELECT
    * EXCLUDE (sums, names, liked),
    names[list_position(sums, list_max(sums))] AS most_watched,
    if(liked = [], 'No watch', array_to_string(liked, ', ')) AS taste
FROM listed
