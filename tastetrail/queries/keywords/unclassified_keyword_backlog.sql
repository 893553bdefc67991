-- uses: period_pairs, scan_period_parquet
WITH tops AS (
    SELECT user_id, unnest([most_search_june, most_search_july]) AS keyword FROM period_pairs
),
asked AS (
    SELECT batch_id, call_error IS NULL AND response IS NOT NULL AS answered,
        unnest(keywords) AS keyword
    FROM model_responses
)
SELECT
    keyword,
    count(DISTINCT user_id) AS users,
    (SELECT count(*) FROM scan_period_parquet WHERE keyword = tops.keyword) AS searches,
    (SELECT count(DISTINCT batch_id) FROM asked WHERE keyword = tops.keyword) AS failed_calls
FROM tops
ANTI JOIN keyword_labels USING (keyword)
ANTI JOIN (SELECT keyword FROM asked WHERE answered) USING (keyword)
WHERE keyword IS NOT NULL
GROUP BY keyword
