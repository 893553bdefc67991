-- uses: ranked_keywords, trend_labels_all_pairs
WITH users AS (
    SELECT greatest(june.keyword_rank, july.keyword_rank) AS needed, trending_type
    FROM trend_labels_all_pairs
    JOIN ranked_keywords AS june ON june.keyword = most_search_june
    JOIN ranked_keywords AS july ON july.keyword = most_search_july
    WHERE classified
)
SELECT
    budget,
    (SELECT count(*) FROM ranked_keywords WHERE keyword_rank <= budget) AS keywords_sent,
    (SELECT (count(*) + 19) // 20 FROM ranked_keywords WHERE keyword_rank <= budget) AS model_calls,
    (
        SELECT count(*) FROM ranked_keywords JOIN keyword_labels USING (keyword)
        WHERE keyword_rank <= budget AND genre <> ''
    ) AS keywords_labelled,
    (SELECT count(*) FROM trend_labels_all_pairs) AS paired_users,
    (SELECT count(*) FROM users WHERE needed <= budget) AS covered_users,
    (SELECT count(*) FROM users WHERE needed <= budget AND trending_type = 'Changed') AS changed_users
FROM (VALUES (10), (100), (1000), (10000), (100000)) AS budgets(budget)
