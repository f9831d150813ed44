WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), daily AS (
    SELECT county_id, population, report_date AS day, sum(cases) AS cases
    FROM current_reports JOIN region_shapes ON feature_id = county_id AND region_kind = 'county'
    WHERE report_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily
), grid AS (
    SELECT county_id, c.population, day, coalesce(cases, 0)::BIGINT AS cases
    FROM (SELECT DISTINCT county_id, population FROM daily) c
    JOIN calendar ON true LEFT JOIN daily USING (county_id, day)
)
SELECT county_id, day, cases,
       (sum(cases) OVER (PARTITION BY county_id ORDER BY day))::BIGINT AS total_cases,
       if(count(*) OVER week = 7, avg(cases) OVER week, NULL) AS mean_7d,
       if(population > 0, 100000 * mean_7d / population, NULL) AS rate_7d
FROM grid
WINDOW week AS (PARTITION BY county_id ORDER BY day ROWS 6 PRECEDING)
