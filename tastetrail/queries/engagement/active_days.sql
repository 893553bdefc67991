-- uses: range_records
SELECT contract, count(DISTINCT log_date)::INT AS activedays FROM range_records GROUP BY contract
