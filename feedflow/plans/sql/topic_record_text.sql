-- Every topic record's value as UTF-8 text.
SELECT topic, "partition", "offset", TRY(decode(value)) AS value FROM topic_records
