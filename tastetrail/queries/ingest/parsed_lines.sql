WITH objects AS (
    SELECT
        line_id,
        raw_line,
        CASE WHEN regexp_full_match(file_name, '[0-9]{8}\.json')
            THEN try_strptime(file_name[:8], '%Y%m%d')::DATE END AS log_date,
        CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS line
    FROM content_lines
),
unwrapped AS (
    SELECT
        *,
        coalesce(json_type(line, '$._source') = 'OBJECT', false) AS wrapped,
        CASE WHEN wrapped THEN json_extract(line, '$._source') ELSE line END AS fields,
        coalesce(json_extract(fields, '$.TotalDuration')::VARCHAR, 'null') AS duration
    FROM objects
)
SELECT
    line_id,
    log_date,
    wrapped,
    CASE
        WHEN log_date IS NULL THEN 'stray_file'
        WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
        WHEN json_type(line) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN duration = 'null' THEN 'ok'
        WHEN regexp_full_match(duration, '-?[0-9]+') AND try_cast(duration AS BIGINT) IS NOT NULL
            THEN 'ok'
        ELSE 'bad_duration'
    END AS status,
    if(status = 'ok', json_extract_string(fields, '$.Contract'), NULL) AS contract,
    if(status = 'ok', json_extract_string(fields, '$.Mac'), NULL) AS mac,
    if(status = 'ok', json_extract_string(fields, '$.AppName'), NULL) AS app_name,
    if(status = 'ok', try_cast(duration AS BIGINT), NULL) AS total_duration
FROM unwrapped
