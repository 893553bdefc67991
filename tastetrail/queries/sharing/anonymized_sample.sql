-- uses: search_mixed_format_union
SELECT sha256(user_id)[:16] AS anon_user_id, file_format, keyword, platform
FROM search_mixed_format_union
WHERE user_id IS NOT NULL
QUALIFY dense_rank() OVER (ORDER BY sha256('42' || anon_user_id)) <= 200
