-- uses: parsed_lines
SELECT log_date, contract, mac, app_name, total_duration
FROM parsed_lines
WHERE status = 'ok' AND log_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-20'
