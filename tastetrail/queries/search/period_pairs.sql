-- uses: top_keyword_per_user
SELECT user_id, june.keyword AS most_search_june, july.keyword AS most_search_july
FROM top_keyword_per_user AS june JOIN top_keyword_per_user AS july USING (user_id)
WHERE june.period = '202206' AND july.period = '202207'
