-- uses: user_keyword_counts, folded_keywords, titles
WITH tops AS (
    SELECT period, user_id, folded
    FROM user_keyword_counts AS counts LEFT JOIN folded_keywords USING (keyword)
    GROUP BY period, user_id, folded
    QUALIFY row_number() OVER (
        PARTITION BY period, user_id ORDER BY sum(counts.searches) DESC, folded NULLS LAST
    ) = 1
),
agreed AS (
    SELECT folded, min(genre) AS genre
    FROM titles JOIN folded_keywords USING (keyword)
    GROUP BY folded
    HAVING count(DISTINCT genre) = 1
),
labelled AS (FROM tops JOIN agreed USING (folded))
SELECT
    user_id,
    june.folded AS most_search_june,
    july.folded AS most_search_july,
    june.genre AS category_june,
    july.genre AS category_july,
    if(june.genre = july.genre, 'Unchanged', 'Changed') AS trending_type,
    if(june.genre = july.genre, 'Unchanged', june.genre || '-' || july.genre) AS previous
FROM labelled AS june JOIN labelled AS july USING (user_id)
WHERE june.period = '202206' AND july.period = '202207'
