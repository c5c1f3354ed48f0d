-- The retweet table built from the feed, without inserted_at.
WITH doc AS (
    SELECT file_name, line_no, line, CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM status_lines
), status AS (
    SELECT file_name, line_no, line, j,
           coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) AS rt
    FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
), entity AS (SELECT file_name, line_no, j AS o FROM status WHERE rt)
SELECT CASE WHEN json_type(o, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.id' AS BIGINT) END AS id, o->>'$.text' AS text, CASE WHEN json_type(o, '$.retweet_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.retweet_count' AS BIGINT) END AS retweet_count,
       CASE WHEN json_type(o, '$.favorite_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.favorite_count' AS BIGINT) END AS favorite_count, o->>'$.lang' AS lang, CASE WHEN json_type(o, '$.retweeted') = 'BOOLEAN' THEN (o->>'$.retweeted')::BOOLEAN END AS retweeted,
       CASE WHEN regexp_full_match(o->>'$.created_at', '[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
            THEN try_strptime(substr(o->>'$.created_at', 5), '%b %d %H:%M:%S %z %Y') END AS created_at, CASE WHEN json_type(o, '$.user.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.user.id' AS BIGINT) END AS user_id, CASE WHEN json_type(o, '$.retweeted_status.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.retweeted_status.id' AS BIGINT) END AS original_id
FROM entity WHERE CASE WHEN json_type(o, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.id' AS BIGINT) END IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CASE WHEN json_type(o, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.id' AS BIGINT) END ORDER BY file_name, line_no) = 1
