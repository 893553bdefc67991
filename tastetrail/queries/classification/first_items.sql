-- uses: salvage_responses
SELECT
    batch_id,
    keyword,
    genre,
    list_contains(keywords, keyword) AND genre IN ('C-DRAMA', 'K-DRAMA', 'Action', 'Horror')
        AS acceptable
FROM salvage_responses JOIN model_responses USING (batch_id)
WHERE keyword IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_id, keyword ORDER BY pos) = 1
