-- uses: range_records
WITH times AS (
    SELECT contract, coalesce(sum(total_duration) FILTER (total_duration > 0), 0) AS watched
    FROM range_records
    GROUP BY contract
),
placed AS (
    SELECT watched, row_number() OVER (ORDER BY watched DESC, contract) - 1 AS p, count(*) OVER () AS n
    FROM times
),
bands AS (
    SELECT (100 * p // n + 1)::INT AS percentile_group, count(*) AS contracts,
        sum(watched)::BIGINT AS total_duration
    FROM placed
    GROUP BY ALL
)
SELECT
    *,
    total_duration / nullif(sum(total_duration) OVER (), 0) AS share,
    sum(total_duration) OVER (ORDER BY percentile_group)
        / nullif(sum(total_duration) OVER (), 0) AS cumulative_share
FROM bands
