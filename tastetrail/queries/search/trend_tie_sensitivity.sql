-- uses: user_keyword_counts
WITH tied AS (
    SELECT DISTINCT period, user_id, nullif(genre, '') AS genre
    FROM user_keyword_counts LEFT JOIN keyword_labels USING (keyword)
    QUALIFY rank() OVER (PARTITION BY period, user_id ORDER BY searches DESC) = 1
),
outcomes AS (
    SELECT
        bool_or((june.genre = july.genre) IS TRUE) AS can_stay,
        bool_or((june.genre <> july.genre) IS TRUE) AS can_change,
        bool_or(june.genre IS NULL OR july.genre IS NULL) AS can_drop_out
    FROM tied AS june JOIN tied AS july USING (user_id)
    WHERE june.period = '202206' AND july.period = '202207'
    GROUP BY user_id
)
SELECT *, count(*) AS users FROM outcomes GROUP BY ALL
