-- uses: search_etl_job
SELECT category_june, category_july, trending_type, count(*) AS users FROM search_etl_job GROUP BY ALL
