-- uses: period_pairs, top_keywords, keyword_mapping, search_etl_job
WITH old_genres AS (SELECT keyword, genre FROM keyword_mapping SEMI JOIN top_keywords USING (keyword)),
old_fact AS (
    SELECT
        user_id,
        june.genre AS old_june,
        july.genre AS old_july,
        if(old_june = old_july, 'Unchanged', 'Changed') AS old_trend
    FROM period_pairs
    JOIN old_genres AS june ON june.keyword = most_search_june
    JOIN old_genres AS july ON july.keyword = most_search_july
),
new_fact AS (
    SELECT user_id, category_june AS new_june, category_july AS new_july, trending_type AS new_trend
    FROM search_etl_job
)
SELECT
    *,
    CASE
        WHEN old_trend IS NULL THEN 'added'
        WHEN new_trend IS NULL THEN 'dropped'
        WHEN old_june <> new_june OR old_july <> new_july THEN 'relabelled'
        ELSE 'same'
    END AS outcome
FROM period_pairs LEFT JOIN old_fact USING (user_id) LEFT JOIN new_fact USING (user_id)
WHERE coalesce(old_trend, new_trend) IS NOT NULL
