-- uses: categorize_apps
SELECT contract, category, sum(total_duration)::BIGINT AS total_duration
FROM categorize_apps
WHERE contract IS NOT NULL
GROUP BY ALL
