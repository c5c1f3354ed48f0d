-- Retweeted originals with no row in the stored tweet table, with the number
-- of distinct retweets pointing to each.
SELECT original_id, count(DISTINCT id) AS retweets
FROM stored_retweet
WHERE original_id IS NOT NULL AND original_id NOT IN (SELECT id FROM stored_tweet WHERE id IS NOT NULL)
GROUP BY original_id
