WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
)
SELECT (2 - grouping(state_code) - grouping(county_id))::INT AS depth, state_code, county_id,
       count(*) AS n_reports, count(DISTINCT site_id) AS n_sites,
       coalesce(sum(tests), 0)::BIGINT AS tests, coalesce(sum(cases), 0)::BIGINT AS cases,
       coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM current_reports LEFT JOIN region_shapes ON feature_id = county_id AND region_kind = 'county'
GROUP BY ROLLUP (state_code, county_id)
