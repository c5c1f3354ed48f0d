-- Per topic: windows, revisions, exact repeat revisions, the sum of every
-- revision's count, and the sum of each window's newest (largest) count.
SELECT topic, count(*) AS windows,
       CAST(sum(revisions) AS BIGINT) AS revisions,
       CAST(sum(revisions - distinct_revisions) AS BIGINT) AS repeated_revisions,
       CAST(sum(summed) AS BIGINT) AS summed_count,
       CAST(sum(latest) AS BIGINT) AS latest_total
FROM (
    SELECT topic, window_start, count(*) AS revisions,
           count(DISTINCT ("count", window_end)) AS distinct_revisions,
           sum("count") AS summed, max("count") AS latest
    FROM window_log GROUP BY topic, window_start
)
GROUP BY topic
