-- The statuses that embed an original object, with author and original.
WITH doc AS (
    SELECT file_name, line_no, line, CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM status_lines
), status AS (
    SELECT file_name, line_no, line, j,
           coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) AS rt
    FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT file_name, line_no,
       TRY_CAST(j->>'$.id' AS BIGINT) AS id,
       CASE WHEN regexp_full_match(j->>'$.created_at', '[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
            THEN try_strptime(substr(j->>'$.created_at', 5), '%b %d %H:%M:%S %z %Y') END AS created_at,
       CASE WHEN json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.user.id' AS BIGINT) END AS user_id,
       CASE WHEN json_type(j, '$.retweeted_status.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.retweeted_status.id' AS BIGINT) END AS original_id
FROM status WHERE rt
