-- uses: categorize_apps
SELECT
    contract,
    log_date,
    coalesce(sum(total_duration) FILTER (category = 'Giải Trí'), 0)::BIGINT AS giai_tri,
    coalesce(sum(total_duration) FILTER (category = 'Phim Truyện'), 0)::BIGINT AS phim_truyen,
    coalesce(sum(total_duration) FILTER (category = 'Thiếu Nhi'), 0)::BIGINT AS thieu_nhi,
    coalesce(sum(total_duration) FILTER (category = 'Thể Thao'), 0)::BIGINT AS the_thao,
    coalesce(sum(total_duration) FILTER (category = 'Truyền Hình'), 0)::BIGINT AS truyen_hinh,
    coalesce(sum(total_duration) FILTER (category = 'Other'), 0)::BIGINT AS other_duration,
    count(*) AS totaldevices
FROM categorize_apps
WHERE contract IS NOT NULL
GROUP BY contract, log_date
