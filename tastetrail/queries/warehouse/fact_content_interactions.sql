-- uses: content_fact
FROM content_fact AS stored(
    Contract, "Giải Trí", "Phim Truyện", "Thiếu Nhi", "Thể Thao", "Truyền Hình",
    TotalDevices, ActiveDays, Most_Watched, Taste
)
