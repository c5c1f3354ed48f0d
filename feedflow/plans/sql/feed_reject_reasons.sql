-- Rejected feed lines per reason, tested in order: blank, not_json,
-- not_object, no_id.
WITH doc AS (
    SELECT line, CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM status_lines
)
SELECT reason, count(*) AS lines
FROM (
    SELECT CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
                WHEN j IS NULL THEN 'not_json'
                WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
                ELSE 'no_id' END AS reason
    FROM doc
    WHERE NOT coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT'), false)
)
GROUP BY reason
