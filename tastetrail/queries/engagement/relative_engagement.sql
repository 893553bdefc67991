-- uses: active_days
WITH observed AS (
    SELECT *, (
        SELECT count(DISTINCT log_date)::INT FROM content_log
        WHERE log_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-20'
    ) AS observed_days
    FROM active_days
)
SELECT
    *,
    CASE WHEN activedays >= 0.6 * observed_days THEN 'High'
        WHEN activedays >= 0.3 * observed_days THEN 'Medium' ELSE 'Low' END AS engagement_level
FROM observed
