-- Feed lines that are not strict-JSON objects with an integer id, raw.
WITH doc AS (
    SELECT file_name, line_no, line, CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM status_lines
)
SELECT file_name, line_no, line
FROM doc
WHERE NOT coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT'), false)
