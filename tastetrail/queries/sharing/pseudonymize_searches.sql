SELECT search_id, folder, sha256(user_id)[:16] AS anon_user_id, keyword, searched_at, platform
FROM search_log
