-- uses: first_items
SELECT
    keyword,
    count(*) AS answers,
    count(DISTINCT genre) AS genres,
    first(genre ORDER BY votes DESC, genre) AS majority_genre,
    max(votes) / count(*) AS majority_share,
    last(genre ORDER BY batch_id) AS latest_genre
FROM (SELECT *, count(*) OVER (PARTITION BY keyword, genre) AS votes FROM first_items)
WHERE keyword <> '' AND genre <> ''
GROUP BY keyword
HAVING genres > 1
