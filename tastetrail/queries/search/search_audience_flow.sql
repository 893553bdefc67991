-- uses: user_months
WITH flagged AS (
    SELECT
        period,
        month_number,
        month_number = min(month_number) OVER (PARTITION BY user_id) AS is_new,
        (user_id, month_number - 1) IN (SELECT (user_id, month_number) FROM user_months) AS stayed
    FROM user_months
)
SELECT
    period,
    count(*) AS active_users,
    count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (stayed) AS retained_users,
    active_users - new_users - retained_users AS returning_users,
    (SELECT count(*) FROM user_months WHERE month_number = flagged.month_number - 1)
        - retained_users AS lost_users
FROM flagged
GROUP BY period, month_number
