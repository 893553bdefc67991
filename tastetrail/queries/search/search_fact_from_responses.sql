-- uses: period_pairs, keyword_mapping
SELECT
    period_pairs.*,
    june.genre AS category_june,
    july.genre AS category_july,
    if(june.genre = july.genre, 'Unchanged', 'Changed') AS trending_type,
    if(june.genre = july.genre, 'Unchanged', june.genre || '-' || july.genre) AS previous
FROM period_pairs
JOIN keyword_mapping AS june ON june.keyword = most_search_june
JOIN keyword_mapping AS july ON july.keyword = most_search_july
