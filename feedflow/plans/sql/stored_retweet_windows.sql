-- Stored retweet rows per 15-minute window of created_at, repeats counted.
SELECT count(*) AS "count",
       time_bucket(INTERVAL 15 MINUTE, created_at) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, created_at) + INTERVAL 15 MINUTE AS window_end
FROM stored_retweet WHERE id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
