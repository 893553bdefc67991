-- uses: app_categories
SELECT content_log.*, coalesce(category, 'Other') AS category
FROM content_log LEFT JOIN app_categories USING (app_name)
