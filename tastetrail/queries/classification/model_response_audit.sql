-- uses: salvage_responses, first_items
SELECT
    batch_id,
    CASE
        WHEN call_error IS NOT NULL OR response IS NULL THEN 'failed'
        WHEN count(pos) = 0 THEN 'empty'
        WHEN min(step) = 1 THEN 'clean'
        ELSE 'repaired'
    END AS status,
    list_unique(keywords)::INT AS asked,
    count(pos)::INT AS item_count,
    (SELECT count(*) FROM first_items WHERE acceptable AND batch_id = calls.batch_id)::INT AS answered,
    (count(pos) FILTER (keyword IS NULL OR NOT list_contains(keywords, keyword)))::INT
        AS unasked_items,
    (count(pos) FILTER (genre IS NULL OR genre NOT IN ('C-DRAMA', 'K-DRAMA', 'Action', 'Horror')))::INT
        AS bad_genre_items,
    (count(keyword) - count(DISTINCT keyword))::INT AS repeated_items
FROM model_responses AS calls LEFT JOIN salvage_responses USING (batch_id)
GROUP BY batch_id, keywords, response, call_error
