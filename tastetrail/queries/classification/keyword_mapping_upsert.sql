-- uses: first_items
WITH accepted AS (
    SELECT * FROM first_items
    WHERE acceptable AND keyword <> ''
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY batch_id DESC) = 1
)
SELECT
    keyword,
    coalesce(accepted.genre, stored.genre) AS genre,
    stored.genre AS old_genre,
    batch_id,
    CASE
        WHEN stored.keyword IS NULL THEN 'inserted'
        WHEN accepted.keyword IS NULL THEN 'untouched'
        WHEN stored.genre IS DISTINCT FROM accepted.genre THEN 'updated'
        ELSE 'confirmed'
    END AS outcome
FROM keyword_labels AS stored FULL JOIN accepted USING (keyword)
