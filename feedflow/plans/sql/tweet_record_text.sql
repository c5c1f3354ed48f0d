-- Every tweet-topic record, key and value as UTF-8 text.
SELECT "partition", "offset", TRY(decode("key")) AS "key", TRY(decode(value)) AS value
FROM topic_records WHERE topic = 'tweet'
