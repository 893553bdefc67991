-- uses: parsed_lines
SELECT * EXCLUDE (log_date, status) FROM parsed_lines WHERE status = 'ok'
