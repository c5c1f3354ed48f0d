-- Status lines per whole hours between their creation hour and the hour of
-- the feed file they sit in; unreadable dates or file names give a null delay.
WITH doc AS (
    SELECT file_name, line_no, line, CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM status_lines
), status AS (
    SELECT file_name, line_no, line, j,
           coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) AS rt
    FROM doc
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
), timed AS (
    SELECT CASE WHEN regexp_full_match(j->>'$.created_at', '[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
                THEN try_strptime(substr(j->>'$.created_at', 5), '%b %d %H:%M:%S %z %Y') END AS created,
           CASE WHEN regexp_matches(file_name, '(\d{4}-\d{2}-\d{2})/statuses-(\d{2})-')
                THEN try_strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})/statuses-(\d{2})-', 1) || ' '
                                  || regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})/statuses-(\d{2})-', 2) || ' +0000',
                                  '%Y-%m-%d %H %z') END AS file_hour
    FROM status
)
SELECT CAST(floor((epoch(file_hour) - epoch(date_trunc('hour', created))) / 3600) AS BIGINT) AS delay_hours,
       count(*) AS lines
FROM timed GROUP BY 1
