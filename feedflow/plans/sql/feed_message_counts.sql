-- Messages the feed split sends to each topic: 2N + R in all.
WITH doc AS (
    SELECT file_name, line_no, line, CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM status_lines
), status AS (
    SELECT file_name, line_no, line, j,
           coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) AS rt
    FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT 'users' AS topic, count(*) FILTER (WHERE json_type(j, '$.user') = 'OBJECT') AS messages FROM status
UNION ALL SELECT 'tweet', count(*) FROM status
UNION ALL SELECT 'retweet', count(*) FILTER (WHERE rt) FROM status
