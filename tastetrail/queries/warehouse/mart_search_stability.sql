-- uses: search_etl_job
SELECT
    trending_type,
    count(*) AS users,
    round(users * 100::DOUBLE / (SELECT count(*) FROM search_etl_job) * 100) / 100 AS percentage
FROM search_etl_job
GROUP BY trending_type
