-- uses: content_fact, search_etl_job
SELECT 'fact_content_interactions' AS table_name, count(*) AS row_count FROM content_fact
UNION ALL SELECT 'fact_search_behavior', count(*) FROM search_etl_job
