-- uses: parsed_lines
SELECT
    log_date,
    count(line_id) > 0 AS present,
    count(line_id) AS line_count,
    count(*) FILTER (status = 'ok') AS records,
    count(*) FILTER (status = 'ok' AND wrapped) AS wrapped_records,
    count(DISTINCT contract) AS contracts
FROM (SELECT DATE '2022-04-01' + n::INT AS log_date FROM range(20) AS days(n))
LEFT JOIN parsed_lines USING (log_date)
GROUP BY log_date
