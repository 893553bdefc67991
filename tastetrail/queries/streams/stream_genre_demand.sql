WITH spans AS (
    SELECT
        time_bucket(INTERVAL 6 HOURS, searched_at) - to_hours(unnest([0, 6, 12, 18])) AS span_start,
        coalesce(nullif(genre, ''), 'Unclassified') AS genre
    FROM search_log LEFT JOIN keyword_labels USING (keyword)
    WHERE searched_at IS NOT NULL
)
SELECT span_start, genre, count(*) AS searches FROM spans GROUP BY ALL
