-- uses: search_etl_job
FROM search_etl_job
