-- One original per status: the embedded one for a retweet, else itself,
-- with this sighting's counter and text.
WITH doc AS (
    SELECT file_name, line_no, line, CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM status_lines
), status AS (
    SELECT file_name, line_no, line, j,
           coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) AS rt
    FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
), original AS (
    SELECT file_name, line_no, CASE WHEN rt THEN j->'$.retweeted_status' ELSE j END AS o FROM status
)
SELECT file_name, line_no,
       CASE WHEN json_type(o, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.id' AS BIGINT) END AS id,
       CASE WHEN regexp_full_match(o->>'$.created_at', '[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
            THEN try_strptime(substr(o->>'$.created_at', 5), '%b %d %H:%M:%S %z %Y') END AS created_at,
       CASE WHEN json_type(o, '$.user.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.user.id' AS BIGINT) END AS user_id,
       CASE WHEN json_type(o, '$.retweet_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.retweet_count' AS BIGINT) END AS retweet_count,
       o->>'$.text' AS text
FROM original
