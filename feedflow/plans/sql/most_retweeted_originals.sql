-- The 100 originals with the most retweets; author and text where the original is stored.
WITH ranked AS (
    SELECT original_id, count(DISTINCT id) AS retweets, count(DISTINCT user_id) AS accounts,
           row_number() OVER (ORDER BY count(DISTINCT id) DESC, original_id) AS rank
    FROM stored_retweet WHERE id IS NOT NULL AND original_id IS NOT NULL
    GROUP BY original_id
)
SELECT CAST(rank AS INTEGER) AS rank, original_id, retweets, accounts,
       (SELECT min(user_id) FROM stored_tweet WHERE id = original_id) AS user_id,
       (SELECT min(text) FROM stored_tweet WHERE id = original_id) AS text
FROM ranked WHERE rank <= 100
