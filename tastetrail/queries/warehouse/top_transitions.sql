-- uses: search_etl_job
SELECT concat(category_june, ' → ', category_july) AS transition, count(*) AS users
FROM search_etl_job
WHERE category_june <> category_july
GROUP BY category_june, category_july
ORDER BY users DESC, transition
LIMIT 10
