-- uses: keyword_frequency
SELECT *, (row_number() OVER (ORDER BY freq DESC, keyword))::INT AS keyword_rank
FROM keyword_frequency
