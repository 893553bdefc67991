-- uses: period_pairs
SELECT keyword, count(*) AS freq
FROM (SELECT unnest([most_search_june, most_search_july]) AS keyword FROM period_pairs)
WHERE keyword IS NOT NULL
GROUP BY keyword
