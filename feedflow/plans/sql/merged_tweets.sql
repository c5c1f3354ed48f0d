-- The stored tweet table, without inserted_at, plus the first record of each
-- tweet-topic id it does not hold yet.
WITH rec AS (
    SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS raw
    FROM topic_records
), doc AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw::JSON END AS j FROM rec
), valid AS (
    SELECT * FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
), fresh AS (
    SELECT CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.id' AS BIGINT) END AS id, j->>'$.text' AS text, CASE WHEN json_type(j, '$.retweet_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.retweet_count' AS BIGINT) END AS retweet_count,
       CASE WHEN json_type(j, '$.favorite_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.favorite_count' AS BIGINT) END AS favorite_count, j->>'$.lang' AS lang, CASE WHEN json_type(j, '$.retweeted') = 'BOOLEAN' THEN (j->>'$.retweeted')::BOOLEAN END AS retweeted,
       CASE WHEN regexp_full_match(j->>'$.created_at', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN timezone('UTC', TRY_CAST(j->>'$.created_at' AS TIMESTAMP)) END AS created_at, CASE WHEN json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.user.id' AS BIGINT) END AS user_id
    FROM valid WHERE topic = 'tweet'
    QUALIFY row_number() OVER (PARTITION BY CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.id' AS BIGINT) END ORDER BY "timestamp", "partition", "offset") = 1
)
SELECT id, text, retweet_count, favorite_count, lang, retweeted, created_at, user_id FROM stored_tweet
UNION ALL
SELECT * FROM fresh WHERE id NOT IN (SELECT id FROM stored_tweet WHERE id IS NOT NULL)
