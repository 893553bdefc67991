-- uses: titles
WITH audiences AS (
    SELECT user_id, keyword, count(*) OVER (PARTITION BY keyword) AS users
    FROM search_log JOIN titles USING (keyword)
    WHERE user_id IS NOT NULL
    GROUP BY user_id, keyword
),
shared AS (
    SELECT a.keyword, b.keyword AS related_keyword, count(*) AS common_users,
        common_users / (a.users + b.users - common_users) AS similarity
    FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.keyword <> b.keyword
    GROUP BY a.keyword, b.keyword, a.users, b.users
    HAVING common_users >= 2
)
SELECT keyword, (row_number() OVER closest)::INT AS related_rank, * EXCLUDE (keyword)
FROM shared
WINDOW closest AS (PARTITION BY keyword ORDER BY similarity DESC, related_keyword)
QUALIFY related_rank <= 10
