WITH kept AS (SELECT origin, mpg FROM cars WHERE origin IS NOT NULL AND isfinite(mpg)),
origins AS (
    SELECT origin, count(*) AS n, stddev_samp(mpg) * pow(count(*), -0.2) AS bandwidth,
           min(mpg) - 3 * bandwidth AS low, max(mpg) + 3 * bandwidth AS high
    FROM kept GROUP BY origin HAVING min(mpg) < max(mpg)
),
grid AS (
    SELECT *, low + (high - low) * step / 99 AS x
    FROM (SELECT *, unnest(range(100))::INTEGER AS step FROM origins)
)
SELECT origin, step, n, bandwidth, x,
       avg(exp(-pow((x - mpg) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN kept USING (origin)
GROUP BY ALL
