-- The entity each status sends to each topic: its author to users, its
-- original (embedded or itself) to tweet, and itself to retweet if it is one.
WITH doc AS (
    SELECT file_name, line_no, line, CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM status_lines
), status AS (
    SELECT file_name, line_no, line, j,
           coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) AS rt
    FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT file_name, line_no, 'users' AS topic,
       CASE WHEN json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.user.id' AS BIGINT) END AS id
FROM status WHERE json_type(j, '$.user') = 'OBJECT'
UNION ALL
SELECT file_name, line_no, 'tweet',
       CASE WHEN NOT rt THEN TRY_CAST(j->>'$.id' AS BIGINT)
            WHEN json_type(j, '$.retweeted_status.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.retweeted_status.id' AS BIGINT) END
FROM status
UNION ALL
SELECT file_name, line_no, 'retweet', TRY_CAST(j->>'$.id' AS BIGINT)
FROM status WHERE rt
