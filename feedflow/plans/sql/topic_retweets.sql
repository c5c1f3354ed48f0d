-- Valid retweet-topic records parsed with the 9-field retweet schema.
WITH rec AS (
    SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS raw
    FROM topic_records
), doc AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw::JSON END AS j FROM rec
), valid AS (
    SELECT * FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT "partition", "offset", CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.id' AS BIGINT) END AS id,
       CASE WHEN json_type(j, '$.retweeted_status') = 'OBJECT' THEN struct_pack(id := CASE WHEN json_type(j, '$.retweeted_status.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.retweeted_status.id' AS BIGINT) END) END AS retweeted_status,
       CASE WHEN json_type(j, '$.user') = 'OBJECT' THEN struct_pack(id := CASE WHEN json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.user.id' AS BIGINT) END) END AS "user",
       j->>'$.text' AS text,
       CASE WHEN json_type(j, '$.retweet_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.retweet_count' AS BIGINT) END AS retweet_count,
       CASE WHEN json_type(j, '$.favorite_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.favorite_count' AS BIGINT) END AS favorite_count,
       j->>'$.lang' AS lang,
       CASE WHEN json_type(j, '$.retweeted') = 'BOOLEAN' THEN (j->>'$.retweeted')::BOOLEAN END AS retweeted,
       j->>'$.created_at' AS created_at
FROM valid WHERE topic = 'retweet'
