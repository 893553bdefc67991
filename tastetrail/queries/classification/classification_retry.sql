WITH still_open AS (
    SELECT DISTINCT batch_id, unnest(keywords) AS keyword
    FROM model_responses AS failed
    WHERE (call_error IS NOT NULL OR response IS NULL) AND NOT EXISTS (
        FROM model_responses AS later
        WHERE later.batch_id > failed.batch_id AND later.keywords IS NOT DISTINCT FROM failed.keywords
            AND later.call_error IS NULL AND later.response IS NOT NULL
    )
)
SELECT batch_id, keyword, nullif(genre, '') AS genre
FROM still_open LEFT JOIN keyword_labels USING (keyword)
WHERE keyword IS NOT NULL
