-- The newest (largest) revision of each window in the changelog.
SELECT topic, window_start, max(window_end) AS window_end, max("count") AS "count"
FROM window_log GROUP BY topic, window_start
