-- uses: scan_period_parquet
SELECT
    folder,
    period,
    count(*) AS searches,
    count(DISTINCT search_id) AS distinct_searches,
    count(DISTINCT user_id) AS users,
    count(*) - count(user_id) AS no_user,
    count(*) - count(keyword) AS no_keyword,
    count(*) FILTER (strftime(searched_at, '%Y%m') <> period) AS other_month
FROM scan_period_parquet
GROUP BY folder, period
