-- Every row of the stored retweet table, unchanged.
SELECT * FROM stored_retweet
