-- uses: categorize_apps, app_categories
SELECT
    app_name,
    count(*) AS records,
    count(DISTINCT contract) AS contracts,
    coalesce(sum(total_duration), 0)::BIGINT AS total_duration,
    (
        SELECT arg_min(rule.category, place) FROM app_categories AS rule
        WHERE upper(rule.app_name) = regexp_extract(upper(seen.app_name), '^\s*([A-Z0-9]+)', 1)
    ) AS resembles
FROM categorize_apps AS seen
WHERE category = 'Other'
GROUP BY app_name
