-- The top-level author of every status, repeats included.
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
       CASE WHEN json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.user.id' AS BIGINT) END AS id,
       j->>'$.user.name' AS name,
       j->>'$.user.screen_name' AS screen_name,
       CASE WHEN json_type(j, '$.user.followers_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.user.followers_count' AS BIGINT) END AS followers_count,
       CASE WHEN regexp_full_match(j->>'$.user.created_at', '[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
            THEN try_strptime(substr(j->>'$.user.created_at', 5), '%b %d %H:%M:%S %z %Y') END AS created_at
FROM status WHERE json_type(j, '$.user') = 'OBJECT'
