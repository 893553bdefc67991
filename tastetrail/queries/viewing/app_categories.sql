SELECT place, category, unnest(apps) AS app_name
FROM (VALUES
    (1, 'Giải Trí', ['RELAX']),
    (2, 'Phim Truyện', ['VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES', 'FIMS', 'BHD', 'DANET']),
    (3, 'Thiếu Nhi', ['CHILD']),
    (4, 'Thể Thao', ['SPORT']),
    (5, 'Truyền Hình', ['CHANNEL', 'DSHD', 'KPLUS', 'KPlus'])
) AS rules(place, category, apps)
