-- uses: top_keyword_per_user
SELECT user_id, period, keyword, searches, nullif(genre, '') AS genre,
    period[:4]::INT * 12 + period[5:]::INT AS month_number
FROM top_keyword_per_user LEFT JOIN keyword_labels USING (keyword)
