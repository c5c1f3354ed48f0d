-- Tweet authors with no row in the stored users table, with their tweet rows.
SELECT user_id, count(*) AS tweets
FROM stored_tweet
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM stored_users WHERE id IS NOT NULL)
GROUP BY user_id
