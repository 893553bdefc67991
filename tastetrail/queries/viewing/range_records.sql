-- uses: categorize_apps
SELECT * FROM categorize_apps
WHERE contract IS NOT NULL AND log_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-20'
