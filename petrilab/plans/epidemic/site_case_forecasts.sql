WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), daily AS (
    SELECT site_id, report_date AS day, sum(cases) AS cases FROM current_reports
    WHERE site_id IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT site_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY site_id
), series AS (
    SELECT site_id, list(coalesce(cases, 0)::DOUBLE ORDER BY day) AS y, count(*) AS n,
           max(day) AS last_day
    FROM calendar LEFT JOIN daily USING (site_id, day) GROUP BY site_id
)
SELECT site_id, h::INT AS horizon, last_day + h::INT AS day,
       y[n] + h * (y[n] - y[1]) / (n - 1) AS drift,
       y[n - 6 + (h - 1) % 7] AS seasonal,
       list_reduce(y, lambda level, value: 0.3 * value + 0.7 * level) AS smoothed
FROM (SELECT *, unnest(generate_series(1, 14)) AS h FROM series WHERE n >= 7)
