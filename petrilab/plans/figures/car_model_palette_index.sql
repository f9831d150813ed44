WITH models AS (
    SELECT model_name, row_number() OVER (ORDER BY min(car_id)) - 1 AS model_index
    FROM cars WHERE model_name IS NOT NULL GROUP BY model_name
), years AS (
    SELECT model_year, row_number() OVER (ORDER BY model_year) - 1 AS year_index
    FROM cars WHERE model_year IS NOT NULL GROUP BY model_year
)
SELECT car_id, model_index, year_index
FROM cars LEFT JOIN models USING (model_name) LEFT JOIN years USING (model_year)
