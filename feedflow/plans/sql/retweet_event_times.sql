-- Retweet created_at text next to the UTC time it denotes, or null.
WITH rec AS (
    SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS raw
    FROM topic_records
), doc AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw::JSON END AS j FROM rec
), valid AS (
    SELECT * FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT "partition", "offset", j->>'$.created_at' AS created_at_raw,
       CASE WHEN regexp_full_match(j->>'$.created_at', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN timezone('UTC', TRY_CAST(j->>'$.created_at' AS TIMESTAMP)) END AS created_at
FROM valid WHERE topic = 'retweet'
