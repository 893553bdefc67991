-- uses: period_pairs
SELECT
    period_pairs.*,
    nullif(june.genre, '') AS category_june,
    nullif(july.genre, '') AS category_july,
    if(category_june = category_july, 'Unchanged', 'Changed') AS trending_type,
    if(category_june = category_july, 'Unchanged', concat_ws('-', category_june, category_july))
        AS previous,
    category_june IS NOT NULL AND category_july IS NOT NULL AS classified
FROM period_pairs
LEFT JOIN keyword_labels AS june ON june.keyword = most_search_june
LEFT JOIN keyword_labels AS july ON july.keyword = most_search_july
