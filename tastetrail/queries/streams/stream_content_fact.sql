-- uses: content_incremental_merge
SELECT
    *,
    CASE greatest(giai_tri, phim_truyen, thieu_nhi, the_thao, truyen_hinh)
        WHEN giai_tri THEN 'Giải Trí' WHEN phim_truyen THEN 'Phim Truyện'
        WHEN thieu_nhi THEN 'Thiếu Nhi' WHEN the_thao THEN 'Thể Thao' ELSE 'Truyền Hình'
    END AS most_watched,
    CASE WHEN activedays >= 20 THEN 'High' WHEN activedays >= 10 THEN 'Medium' ELSE 'Low' END
        AS engagement_level
FROM content_incremental_merge
