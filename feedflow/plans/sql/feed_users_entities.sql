-- The users table built from the feed, without inserted_at: one row per
-- top-level author id, values from its first sighting.
WITH doc AS (
    SELECT file_name, line_no, line, CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM status_lines
), status AS (
    SELECT file_name, line_no, line, j,
           coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) AS rt
    FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
), entity AS (SELECT file_name, line_no, j->'$.user' AS o FROM status WHERE json_type(j, '$.user') = 'OBJECT')
SELECT CASE WHEN json_type(o, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.id' AS BIGINT) END AS id, o->>'$.name' AS name, o->>'$.screen_name' AS screen_name,
       o->>'$.location' AS location, o->>'$.url' AS url, o->>'$.description' AS description,
       CASE WHEN json_type(o, '$.verified') = 'BOOLEAN' THEN (o->>'$.verified')::BOOLEAN END AS verified,
       CASE WHEN json_type(o, '$.followers_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.followers_count' AS BIGINT) END AS followers_count, CASE WHEN json_type(o, '$.friends_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.friends_count' AS BIGINT) END AS friends_count,
       CASE WHEN json_type(o, '$.listed_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.listed_count' AS BIGINT) END AS listed_count, CASE WHEN json_type(o, '$.favourites_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.favourites_count' AS BIGINT) END AS favourites_count,
       CASE WHEN json_type(o, '$.statuses_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.statuses_count' AS BIGINT) END AS statuses_count,
       CASE WHEN regexp_full_match(o->>'$.created_at', '[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
            THEN try_strptime(substr(o->>'$.created_at', 5), '%b %d %H:%M:%S %z %Y') END AS created_at
FROM entity WHERE CASE WHEN json_type(o, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.id' AS BIGINT) END IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CASE WHEN json_type(o, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o->>'$.id' AS BIGINT) END ORDER BY file_name, line_no) = 1
