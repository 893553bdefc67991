-- uses: folded_keywords, titles
WITH vocabulary AS (
    SELECT keyword, count(*) AS searches FROM search_log WHERE keyword <> '' GROUP BY keyword
),
agreed AS (
    SELECT folded, min(genre) AS genre
    FROM titles JOIN folded_keywords USING (keyword)
    GROUP BY folded
    HAVING count(DISTINCT genre) = 1
)
SELECT keyword, searches, (row_number() OVER (ORDER BY searches DESC, keyword) - 1) // 20 AS batch_id,
    genre
FROM vocabulary
LEFT JOIN (SELECT keyword, genre FROM folded_keywords JOIN agreed USING (folded)) USING (keyword)
