-- Every tweet-topic record, unchanged.
SELECT * FROM topic_records WHERE topic = 'tweet'
