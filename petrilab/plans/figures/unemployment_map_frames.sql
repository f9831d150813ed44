WITH latest AS (
    SELECT region_id AS feature_id, rate_month,
           if(isfinite(unemployment), unemployment, NULL) AS value
    FROM unemployment_rates WHERE region_id IS NOT NULL AND rate_month IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY region_id, rate_month)
), valued AS (
    SELECT feature_id, rate_month, region_kind, value
    FROM region_shapes JOIN (SELECT DISTINCT rate_month FROM latest) ON true
    LEFT JOIN latest USING (feature_id, rate_month)
), scaled AS (
    SELECT *, min(value) OVER (PARTITION BY region_kind) AS lo,
           max(value) OVER (PARTITION BY region_kind) AS hi
    FROM valued
), placed AS (
    SELECT *, 3 * if(hi = lo, 0 * value, (value - lo) / (hi - lo)) AS along,
           least(floor(along), 2)::INT AS s
    FROM scaled
)
SELECT feature_id, rate_month, region_kind, value,
       if(value IS NULL, NULL, '#' || array_to_string([
           printf('%02x', floor(c[s + 1] + (c[s + 2] - c[s + 1]) * (along - s) + 0.5)::INT)
           FOR c IN [[255, 254, 253, 227], [255, 204, 141, 26], [178, 92, 60, 28]]
       ], '')) AS colour
FROM placed
