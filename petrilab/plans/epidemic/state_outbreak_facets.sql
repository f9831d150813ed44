WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), daily AS (
    SELECT state_code, report_date AS day, sum(coalesce(cases, 0)) AS cases
    FROM current_reports JOIN region_shapes ON feature_id = county_id AND region_kind = 'county'
    WHERE report_date IS NOT NULL AND state_code IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily
), totals AS (
    SELECT state_code, calendar.day, sum(cases) AS total
    FROM calendar JOIN daily ON daily.day <= calendar.day GROUP BY ALL
), starts AS (
    SELECT state_code, min(day) AS first_day, arg_min(total, day) AS first_total,
           row_number() OVER (ORDER BY min(day), state_code) - 1 AS panel
    FROM totals WHERE total >= 100 GROUP BY state_code
)
SELECT state_code, (day - first_day)::INT AS step, day, (total - first_total)::BIGINT AS growth,
       (panel // 4)::INT AS panel_row, (panel % 4)::INT AS panel_col
FROM totals JOIN starts USING (state_code)
WHERE day >= first_day
