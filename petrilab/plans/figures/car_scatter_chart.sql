WITH kept AS (
    SELECT *, min(car_id) OVER (PARTITION BY origin) AS first_car,
           min(weight) OVER () AS lo, max(weight) OVER () AS hi
    FROM cars
    WHERE origin IS NOT NULL AND weight IS NOT NULL AND isfinite(horsepower) AND isfinite(mpg)
)
SELECT car_id, horsepower AS x, mpg AS y, origin,
       (dense_rank() OVER (ORDER BY first_car) - 1)::INT AS hue_index,
       if(hi = lo, 40, 40 + 360 * (weight - lo) / (hi - lo)) AS marker_size
FROM kept
