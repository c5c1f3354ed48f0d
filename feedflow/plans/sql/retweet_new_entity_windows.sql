-- New retweet entities per 15-minute window of their first record's created_at.
WITH rec AS (
    SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS raw
    FROM topic_records
), doc AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw::JSON END AS j FROM rec
), valid AS (
    SELECT * FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
), first_record AS (
    SELECT topic, CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.id' AS BIGINT) END AS id, CASE WHEN regexp_full_match(j->>'$.created_at', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN timezone('UTC', TRY_CAST(j->>'$.created_at' AS TIMESTAMP)) END AS created_at
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY topic, CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.id' AS BIGINT) END ORDER BY "timestamp", "partition", "offset") = 1
)
SELECT count(id) AS "count",
       time_bucket(INTERVAL 15 MINUTE, created_at) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, created_at) + INTERVAL 15 MINUTE AS window_end
FROM first_record WHERE created_at IS NOT NULL AND topic = 'retweet'
GROUP BY ALL
