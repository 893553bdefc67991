SELECT folder[:6] AS period, user_id, keyword, count(*) AS searches
FROM search_log
WHERE user_id IS NOT NULL AND regexp_matches(folder, '^[0-9]{4}(0[1-9]|1[0-2])')
GROUP BY ALL
