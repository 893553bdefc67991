-- uses: search_etl_job
SELECT
    category_june,
    category_july,
    (row_number() OVER (transition ORDER BY count(*) DESC, most_search_july))::INT AS keyword_rank,
    most_search_july AS keyword,
    count(*) AS users,
    count(*) / sum(count(*)) OVER transition AS share
FROM search_etl_job
WHERE category_june <> category_july
GROUP BY category_june, category_july, most_search_july
WINDOW transition AS (PARTITION BY category_june, category_july)
QUALIFY keyword_rank <= 5
