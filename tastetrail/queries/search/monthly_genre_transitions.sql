-- uses: user_months
SELECT
    one.period,
    one.genre AS category_before,
    two.genre AS category_after,
    count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY one.period, one.genre) AS share
FROM user_months AS one
JOIN user_months AS two ON two.user_id = one.user_id AND two.month_number = one.month_number + 1
WHERE one.genre IS NOT NULL AND two.genre IS NOT NULL
GROUP BY one.period, one.genre, two.genre
