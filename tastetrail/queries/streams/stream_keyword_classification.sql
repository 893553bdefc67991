SELECT keyword, nullif(min(genre), '') AS genre
FROM search_log LEFT JOIN keyword_labels USING (keyword)
WHERE keyword <> ''
GROUP BY keyword
HAVING count(DISTINCT user_id) >= 3
