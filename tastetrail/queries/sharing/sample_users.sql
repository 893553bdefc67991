-- uses: pseudonymize_searches
SELECT DISTINCT anon_user_id
FROM pseudonymize_searches
WHERE anon_user_id IS NOT NULL
ORDER BY sha256('42' || anon_user_id)
LIMIT 200
