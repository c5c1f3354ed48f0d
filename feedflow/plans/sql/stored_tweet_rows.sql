-- Every row of the stored tweet table, unchanged.
SELECT * FROM stored_tweet
