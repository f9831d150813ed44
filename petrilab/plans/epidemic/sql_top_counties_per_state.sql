WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), weekly AS (
    SELECT state_code, date_trunc('week', report_date)::DATE AS week_start, county_id, population,
           sum(coalesce(cases, 0))::BIGINT AS cases
    FROM current_reports JOIN region_shapes ON feature_id = county_id AND region_kind = 'county'
    WHERE report_date IS NOT NULL AND state_code IS NOT NULL AND population > 0 GROUP BY ALL
)
SELECT state_code, week_start,
       (row_number() OVER (
           PARTITION BY state_code, week_start ORDER BY rate DESC, county_id
       ))::INT AS place,
       county_id, cases, rate
FROM (SELECT *, 100000 * cases / population AS rate FROM weekly)
QUALIFY place <= 3
