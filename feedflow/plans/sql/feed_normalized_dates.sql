-- Raw status dates next to the same instant as UTC text with microseconds.
WITH doc AS (
    SELECT file_name, line_no, line, CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM status_lines
), status AS (
    SELECT file_name, line_no, line, j,
           coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) AS rt
    FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT file_name, line_no, j->>'$.created_at' AS raw,
       strftime(timezone('UTC',
           CASE WHEN regexp_full_match(j->>'$.created_at', '[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
                THEN try_strptime(substr(j->>'$.created_at', 5), '%b %d %H:%M:%S %z %Y') END),
           '%Y-%m-%d %H:%M:%S.%f') AS normalized
FROM status WHERE j->>'$.created_at' IS NOT NULL
