-- uses: range_records
WITH watching AS (
    SELECT contract, category, count(*) OVER (PARTITION BY category) AS watchers
    FROM range_records
    WHERE category <> 'Other'
    GROUP BY contract, category
    HAVING sum(total_duration) > 0
)
SELECT
    a.category AS category_a,
    b.category AS category_b,
    count(*) AS contracts,
    contracts / a.watchers AS confidence,
    confidence * (SELECT count(DISTINCT contract) FROM range_records) / b.watchers AS lift
FROM watching AS a JOIN watching AS b ON a.contract = b.contract AND a.category <> b.category
GROUP BY a.category, b.category, a.watchers, b.watchers
