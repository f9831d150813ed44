WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), daily AS (
    SELECT county_id, report_date AS day, sum(cases) AS cases FROM current_reports
    WHERE county_id IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT county_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY county_id
), series AS (
    SELECT county_id, list(coalesce(cases, 0)::DOUBLE ORDER BY day) AS y, count(*) AS n,
           max(day) AS last_day
    FROM calendar LEFT JOIN daily USING (county_id, day) GROUP BY county_id
), errors AS (
    SELECT county_id, unnest(['drift', 'seasonal', 'smoothed']) AS method,
           unnest([
               y[t] + 7 * (y[t] - y[1]) / (t - 1),
               y[t],
               list_reduce(y[:t], lambda level, value: 0.3 * value + 0.7 * level)
           ]) - y[t + 7] AS miss
    FROM (SELECT *, unnest(generate_series(7, n - 7)) AS t FROM series)
)
SELECT county_id, method, count(*) AS n_origins, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY ALL
