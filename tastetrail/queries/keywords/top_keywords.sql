-- uses: ranked_keywords
SELECT * FROM ranked_keywords WHERE keyword_rank <= 1000
