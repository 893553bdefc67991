-- uses: content_fact, search_etl_job, mart_interest_change_summary, mart_search_stability
SELECT 'analytics_content_behavior' AS view_name, 10 AS column_count, count(*) AS row_count
FROM content_fact
UNION ALL SELECT 'analytics_search_behavior', 7, count(*) FROM search_etl_job
UNION ALL SELECT 'mart_contract_engagement', 4, count(*) FROM content_fact
UNION ALL SELECT 'mart_interest_change_summary', 4, count(*) FROM mart_interest_change_summary
UNION ALL SELECT 'mart_search_stability', 3, count(*) FROM mart_search_stability
