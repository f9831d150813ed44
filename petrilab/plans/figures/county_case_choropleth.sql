WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), totals AS (
    SELECT county_id, sum(cases)::BIGINT AS cases FROM current_reports GROUP BY county_id
), valued AS (
    SELECT feature_id, region_name, cases,
           if(population > 0, 100000 * cases / population, NULL) AS value
    FROM region_shapes LEFT JOIN totals ON feature_id = county_id WHERE region_kind = 'county'
), scaled AS (
    SELECT *, min(value) OVER () AS lo,
           max(value) OVER () AS hi
    FROM valued
), placed AS (
    SELECT *, 3 * if(hi = lo, 0 * value, (value - lo) / (hi - lo)) AS along,
           least(floor(along), 2)::INT AS s
    FROM scaled
)
SELECT feature_id, region_name, cases, value,
       if(value IS NULL, NULL, '#' || array_to_string([
           printf('%02x', floor(c[s + 1] + (c[s + 2] - c[s + 1]) * (along - s) + 0.5)::INT)
           FOR c IN [[255, 254, 253, 227], [255, 204, 141, 26], [178, 92, 60, 28]]
       ], '')) AS colour
FROM placed
