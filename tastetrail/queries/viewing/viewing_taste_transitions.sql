-- uses: app_categories
WITH sums AS (
    SELECT contract, log_date > DATE '2022-04-20' AS later, place, category,
        sum(total_duration) AS watched
    FROM content_log JOIN app_categories USING (app_name)
    WHERE log_date BETWEEN DATE '2022-04-01' AND DATE '2022-05-10'
    GROUP BY ALL
),
favourites AS (
    SELECT * FROM sums WHERE watched > 0
    QUALIFY row_number() OVER (PARTITION BY contract, later ORDER BY watched DESC, place) = 1
)
SELECT
    one.category AS category_before,
    two.category AS category_after,
    if(one.category = two.category, 'Unchanged', 'Changed') AS trending_type,
    count(*) AS contracts
FROM favourites AS one JOIN favourites AS two USING (contract)
WHERE two.later AND NOT one.later
GROUP BY ALL
