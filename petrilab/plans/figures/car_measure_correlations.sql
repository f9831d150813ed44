WITH names AS (
    SELECT ['model_year', 'displacement', 'horsepower', 'weight', 'acceleration', 'mpg'] AS list
),
measured AS (
    SELECT car_id, unnest((SELECT list FROM names)) AS name,
           unnest([model_year, displacement, horsepower, weight, acceleration, mpg]) AS value
    FROM cars
),
ranked AS (
    SELECT a.name AS measure_x, b.name AS measure_y, a.value AS x, b.value AS y,
           rank() OVER (PARTITION BY a.name, b.name ORDER BY a.value)
               + (count(*) OVER (PARTITION BY a.name, b.name, a.value) - 1) / 2 AS rank_x,
           rank() OVER (PARTITION BY a.name, b.name ORDER BY b.value)
               + (count(*) OVER (PARTITION BY a.name, b.name, b.value) - 1) / 2 AS rank_y
    FROM measured a JOIN measured b USING (car_id)
    WHERE isfinite(a.value) AND isfinite(b.value)
),
grid AS (
    SELECT measure_x, unnest(list) AS measure_y
    FROM (SELECT unnest(list) AS measure_x, list FROM names)
)
SELECT measure_x, measure_y, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM grid LEFT JOIN ranked USING (measure_x, measure_y)
GROUP BY ALL
