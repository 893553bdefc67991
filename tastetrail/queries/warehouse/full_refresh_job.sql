-- uses: content_etl_job, mart_search_stability, top_transitions
SELECT
    'engagement' AS report,
    CASE WHEN activedays >= 20 THEN 'High' WHEN activedays >= 10 THEN 'Medium' ELSE 'Low' END AS label,
    count(*) AS members,
    NULL::DOUBLE AS percentage
FROM content_etl_job
GROUP BY label
UNION ALL SELECT 'stability', * FROM mart_search_stability
UNION ALL SELECT 'transitions', *, NULL FROM top_transitions
