-- uses: content_fact
SELECT
    contract, most_watched, taste, activedays, totaldevices,
    giai_tri AS "Giải Trí", phim_truyen AS "Phim Truyện", thieu_nhi AS "Thiếu Nhi",
    the_thao AS "Thể Thao", truyen_hinh AS "Truyền Hình"
FROM content_fact
