WITH daily AS (
    SELECT n_nationkey, ts::DATE AS day, count(*) AS n
    FROM events JOIN customer ON user_id = c_custkey JOIN nation ON c_nationkey = n_nationkey
    WHERE ts IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily
)
SELECT n_nationkey, n_name, day, coalesce(n, 0) AS n_events,
       if(count(*) OVER week = 7, round(avg(coalesce(n, 0)) OVER week, 6), NULL) AS mean_7d
FROM (SELECT * FROM nation SEMI JOIN daily USING (n_nationkey)) JOIN calendar ON true
LEFT JOIN daily USING (n_nationkey, day)
WINDOW week AS (PARTITION BY n_nationkey ORDER BY day ROWS 6 PRECEDING)
