-- Per stored entity table: rows, exact repeats of an earlier row, ids
-- written again at a later time, and rows without an id.
SELECT 'users' AS "table", count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stored_users)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT id FROM stored_users WHERE id IS NOT NULL
                              GROUP BY id HAVING count(DISTINCT inserted_at) > 1)) AS reinserted_ids,
       count(*) FILTER (WHERE id IS NULL) AS null_id_rows
FROM stored_users
UNION ALL
SELECT 'tweet' AS "table", count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stored_tweet)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT id FROM stored_tweet WHERE id IS NOT NULL
                              GROUP BY id HAVING count(DISTINCT inserted_at) > 1)) AS reinserted_ids,
       count(*) FILTER (WHERE id IS NULL) AS null_id_rows
FROM stored_tweet
UNION ALL
SELECT 'retweet' AS "table", count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stored_retweet)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT id FROM stored_retweet WHERE id IS NOT NULL
                              GROUP BY id HAVING count(DISTINCT inserted_at) > 1)) AS reinserted_ids,
       count(*) FILTER (WHERE id IS NULL) AS null_id_rows
FROM stored_retweet
