-- uses: salvage_responses, first_items
WITH asked AS (
    SELECT DISTINCT batch_id, unnest(keywords) AS keyword
    FROM model_responses SEMI JOIN salvage_responses USING (batch_id)
),
graded AS (
    SELECT
        keyword,
        [
            CASE WHEN coalesce(given, '') = '' THEN 'none'
                WHEN given IN ('C-DRAMA', 'K-DRAMA', 'Action', 'Horror') THEN given
                ELSE 'unknown' END
            FOR given IN [keyword_labels.genre, first_items.genre]
        ] AS genres
    FROM asked JOIN keyword_labels USING (keyword) LEFT JOIN first_items USING (batch_id, keyword)
),
cells AS (
    SELECT genres[1] AS label_genre, genres[2] AS model_genre, count(*) AS questions,
        count(DISTINCT keyword) AS keyword_count
    FROM graded
    GROUP BY ALL
)
SELECT *, questions / sum(questions) OVER (PARTITION BY label_genre) AS share FROM cells
