-- uses: search_etl_job
WITH members AS (
    SELECT 'dim_user' AS dimension, user_id AS member FROM search_etl_job
    UNION SELECT 'dim_keyword', unnest([most_search_june, most_search_july]) FROM search_etl_job
    UNION SELECT 'dim_category', unnest([category_june, category_july]) FROM search_etl_job
    UNION SELECT 'dim_trend_type', trending_type FROM search_etl_job
)
SELECT *, NULL::INT AS period_year, NULL::INT AS period_month FROM members
UNION ALL VALUES ('dim_period', 'June', 2022, 6), ('dim_period', 'July', 2022, 7)
