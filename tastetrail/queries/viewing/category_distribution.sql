-- uses: categorize_apps
SELECT log_date, category, count(*) AS records, count(DISTINCT app_name) AS app_names
FROM categorize_apps
GROUP BY ALL
