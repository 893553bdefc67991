-- uses: contract_days
WITH firsts AS (
    SELECT contract, date_trunc('week', min(log_date))::DATE AS cohort_week
    FROM contract_days
    GROUP BY contract
),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM firsts)
SELECT
    cohort_week,
    ((log_date - cohort_week) // 7)::INT AS week_offset,
    cohort_size,
    count(DISTINCT contract) AS active_contracts,
    active_contracts / cohort_size AS retention
FROM contract_days JOIN cohorts USING (contract)
GROUP BY cohort_week, week_offset, cohort_size
