WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), daily AS (
    SELECT site_id, report_date AS day, count(*) AS n_reports, sum(cases) AS cases
    FROM current_reports WHERE site_id IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily
)
SELECT site_id, day, (day - (SELECT min(day) FROM daily))::INT AS step,
       coalesce(n_reports, 0) AS n_reports, coalesce(cases, 0)::BIGINT AS cases
FROM (SELECT DISTINCT site_id FROM daily) JOIN calendar ON true
LEFT JOIN daily USING (site_id, day)
