-- uses: scan_period_parquet, titles
WITH counts AS (
    SELECT
        user_id,
        genre,
        count(*) FILTER (period = '202206') AS june,
        count(*) FILTER (period = '202207') AS july,
        (sum(june) OVER (PARTITION BY user_id))::BIGINT AS searches_june,
        (sum(july) OVER (PARTITION BY user_id))::BIGINT AS searches_july
    FROM scan_period_parquet JOIN titles USING (keyword)
    WHERE user_id IS NOT NULL
    GROUP BY user_id, genre
)
SELECT
    user_id,
    searches_june,
    searches_july,
    first(genre ORDER BY june DESC, genre) AS main_june,
    first(genre ORDER BY july DESC, genre) AS main_july,
    sum(abs(june / searches_june - july / searches_july)) / 2 AS mix_shift
FROM counts
WHERE searches_june > 0 AND searches_july > 0
GROUP BY ALL
