-- uses: trend_labels_all_pairs, top_keywords
SELECT * EXCLUDE (classified)
FROM trend_labels_all_pairs
WHERE classified
    AND most_search_june IN (SELECT keyword FROM top_keywords)
    AND most_search_july IN (SELECT keyword FROM top_keywords)
