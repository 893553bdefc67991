-- uses: contract_days
WITH counts AS (
    SELECT
        count(*) FILTER (log_date <= DATE '2022-04-20') AS one,
        count(*) FILTER (log_date > DATE '2022-04-20') AS two
    FROM contract_days
    WHERE log_date BETWEEN DATE '2022-04-01' AND DATE '2022-05-10'
    GROUP BY contract
),
moves AS (
    SELECT
        CASE WHEN one = 20 THEN 'High' WHEN one >= 10 THEN 'Medium' WHEN one > 0 THEN 'Low'
            ELSE 'Inactive' END AS level_before,
        CASE WHEN two = 20 THEN 'High' WHEN two >= 10 THEN 'Medium' WHEN two > 0 THEN 'Low'
            ELSE 'Inactive' END AS level_after,
        count(*) AS contracts
    FROM counts
    GROUP BY ALL
)
SELECT *, contracts / sum(contracts) OVER (PARTITION BY level_before) AS share FROM moves
