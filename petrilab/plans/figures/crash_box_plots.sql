WITH boxes AS (
    SELECT abbrev, count(*) AS n, quantile_cont(total, 0.25) AS q1,
           quantile_cont(total, 0.5) AS median, quantile_cont(total, 0.75) AS q3
    FROM crash_rates WHERE isfinite(total) GROUP BY abbrev
), sections AS (
    SELECT *, round(greatest(q1 - total, total - q3) - 1.5 * (q3 - q1), 9) <= 0 AS is_near
    FROM crash_rates JOIN boxes USING (abbrev) WHERE isfinite(total)
)
SELECT abbrev, n, q1, median, q3, min(total) FILTER (is_near) AS whisker_low,
       max(total) FILTER (is_near) AS whisker_high, count(*) FILTER (NOT is_near) AS n_outliers
FROM sections GROUP BY ALL
