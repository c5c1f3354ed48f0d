-- Writes of a window whose count is below that of an earlier write of it.
WITH writes AS (
    SELECT DISTINCT topic, window_start, window_end, written_at, "count" FROM window_revisions
)
SELECT w.topic, w.window_start, w.window_end, w.written_at, w."count", max(e."count") AS earlier_max
FROM writes w JOIN writes e
  ON w.topic IS NOT DISTINCT FROM e.topic
 AND w.window_start IS NOT DISTINCT FROM e.window_start
 AND w.window_end IS NOT DISTINCT FROM e.window_end
 AND e.written_at < w.written_at
GROUP BY ALL
HAVING max(e."count") > w."count"
