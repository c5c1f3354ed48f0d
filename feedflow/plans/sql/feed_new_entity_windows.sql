-- New accounts, originals and retweets per topic and 15-minute window: each
-- id counts once, at the creation time of its first feed sighting.
WITH doc AS (
    SELECT file_name, line_no, line, CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM status_lines
), status AS (
    SELECT file_name, line_no, line, j,
           coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) AS rt
    FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
), sighting AS (
    SELECT 'users' AS topic,
           CASE WHEN json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.user.id' AS BIGINT) END AS id,
           j->>'$.user.created_at' AS raw_date, file_name, line_no
    FROM status WHERE json_type(j, '$.user') = 'OBJECT'
    UNION ALL
    SELECT 'tweet',
           CASE WHEN NOT rt THEN TRY_CAST(j->>'$.id' AS BIGINT)
                WHEN json_type(j, '$.retweeted_status.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.retweeted_status.id' AS BIGINT) END,
           CASE WHEN rt THEN j->>'$.retweeted_status.created_at' ELSE j->>'$.created_at' END,
           file_name, line_no
    FROM status
    UNION ALL
    SELECT 'retweet', TRY_CAST(j->>'$.id' AS BIGINT), j->>'$.created_at', file_name, line_no
    FROM status WHERE rt
), first_sighting AS (
    SELECT topic, id,
           CASE WHEN regexp_full_match(raw_date, '[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
                THEN try_strptime(substr(raw_date, 5), '%b %d %H:%M:%S %z %Y') END AS created_at
    FROM sighting WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY file_name, line_no) = 1
)
SELECT topic,
       time_bucket(INTERVAL 15 MINUTE, created_at) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, created_at) + INTERVAL 15 MINUTE AS window_end,
       count(id) AS "count"
FROM first_sighting WHERE created_at IS NOT NULL
GROUP BY ALL
