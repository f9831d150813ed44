WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), totals AS (
    SELECT county_id, sum(cases) AS cases FROM current_reports GROUP BY county_id
), latest AS (
    SELECT * FROM unemployment_rates WHERE rate_month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY rate_month DESC, line_no DESC) = 1
), kept AS (
    SELECT *, min(feature_id) OVER (PARTITION BY state_code) AS first_county,
           min(population) OVER () AS lo, max(population) OVER () AS hi
    FROM region_shapes JOIN totals ON feature_id = county_id JOIN latest ON feature_id = region_id
    WHERE region_kind = 'county' AND isfinite(unemployment) AND cases IS NOT NULL
      AND population > 0 AND state_code IS NOT NULL
)
SELECT feature_id, state_code, unemployment AS x, 100000 * cases / population AS y,
       (dense_rank() OVER (ORDER BY first_county) - 1)::INT AS hue_index,
       if(hi = lo, 40, 40 + 360 * (population - lo) / (hi - lo)) AS marker_size
FROM kept
