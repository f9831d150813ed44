WITH steps AS (
    SELECT series_id, day_no, unnest(['A', 'B', 'C', 'D']) AS line,
           unnest([changes[1], changes[2], changes[3], changes[4]]) AS change
    FROM (SELECT DISTINCT * FROM daily_changes)
), levels AS (
    SELECT series_id, DATE '2016-01-01' + day_no AS day, line,
           sum(if(isfinite(change), change, NULL)) OVER (
               PARTITION BY series_id, line ORDER BY day_no
           ) AS level
    FROM steps
)
SELECT *, if(count(level) OVER week = 7, avg(level) OVER week, NULL) AS smoothed
FROM levels
WINDOW week AS (PARTITION BY series_id, line ORDER BY day ROWS 6 PRECEDING)
