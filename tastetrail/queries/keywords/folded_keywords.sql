-- DuckDB recomposes after it strips marks, so this holds for Latin script but not for Hangul.
SELECT
    keyword,
    trim(
        regexp_replace(replace(strip_accents(lower(keyword)), 'đ', 'd'), '[ \t-\r]+', ' ', 'g'), ' '
    ) AS folded,
    count(search_id) AS searches
FROM (SELECT keyword, search_id FROM search_log UNION ALL SELECT keyword, NULL FROM keyword_labels)
GROUP BY keyword
