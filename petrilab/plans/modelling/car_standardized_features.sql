WITH measures AS (
    SELECT car_id, unnest(range(5)) AS measure,
           unnest([displacement, horsepower, weight, acceleration, mpg]) AS value
    FROM cars
), scores AS (
    SELECT car_id, measure,
           if(min(value) OVER peers = max(value) OVER peers, 0,
              (value - avg(value) OVER peers) / stddev_samp(value) OVER peers) AS z
    FROM measures WHERE isfinite(value)
    WINDOW peers AS (PARTITION BY measure)
)
SELECT car_id, max(z) FILTER (measure = 0) AS z_displacement,
       max(z) FILTER (measure = 1) AS z_horsepower, max(z) FILTER (measure = 2) AS z_weight,
       max(z) FILTER (measure = 3) AS z_acceleration, max(z) FILTER (measure = 4) AS z_mpg
FROM cars LEFT JOIN scores USING (car_id) GROUP BY car_id
