-- Valid users-topic records parsed with the 13 account fields.
WITH rec AS (
    SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS raw
    FROM topic_records
), doc AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw::JSON END AS j FROM rec
), valid AS (
    SELECT * FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT "partition", "offset",
       CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.id' AS BIGINT) END AS id,
       j->>'$.name' AS name, j->>'$.screen_name' AS screen_name, j->>'$.location' AS location,
       j->>'$.url' AS url, j->>'$.description' AS description,
       CASE WHEN json_type(j, '$.verified') = 'BOOLEAN' THEN (j->>'$.verified')::BOOLEAN END AS verified,
       CASE WHEN json_type(j, '$.followers_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.followers_count' AS BIGINT) END AS followers_count,
       CASE WHEN json_type(j, '$.friends_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.friends_count' AS BIGINT) END AS friends_count,
       CASE WHEN json_type(j, '$.listed_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.listed_count' AS BIGINT) END AS listed_count,
       CASE WHEN json_type(j, '$.favourites_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.favourites_count' AS BIGINT) END AS favourites_count,
       CASE WHEN json_type(j, '$.statuses_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.statuses_count' AS BIGINT) END AS statuses_count,
       j->>'$.created_at' AS created_at
FROM valid WHERE topic = 'users'
