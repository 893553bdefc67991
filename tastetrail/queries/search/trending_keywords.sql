-- uses: scan_period_parquet
WITH audiences AS (
    SELECT
        keyword,
        count(DISTINCT user_id) FILTER (period = '202206') AS users_june,
        count(DISTINCT user_id) FILTER (period = '202207') AS users_july,
        users_july - users_june AS user_change
    FROM scan_period_parquet
    WHERE keyword <> ''
    GROUP BY keyword
    HAVING user_change <> 0
),
movers AS (
    SELECT audiences.*, coalesce(nullif(genre, ''), 'Unclassified') AS genre,
        if(user_change > 0, 'rising', 'falling') AS direction
    FROM audiences LEFT JOIN keyword_labels USING (keyword)
)
SELECT genre, direction, (row_number() OVER listing)::INT AS keyword_rank, * EXCLUDE (genre, direction)
FROM movers
WINDOW listing AS (PARTITION BY genre, direction ORDER BY abs(user_change) DESC, keyword)
QUALIFY keyword_rank <= 20
