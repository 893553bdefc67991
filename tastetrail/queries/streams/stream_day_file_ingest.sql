-- uses: parsed_lines
SELECT
    log_date,
    count(*) FILTER (status = 'ok') AS records,
    count(*) FILTER (status <> 'ok') AS bad_lines,
    count(DISTINCT contract) AS contracts,
    coalesce(sum(total_duration), 0)::BIGINT AS total_duration
FROM parsed_lines
WHERE log_date IS NOT NULL AND status <> 'blank'
GROUP BY log_date
