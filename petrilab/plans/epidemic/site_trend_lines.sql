WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), points AS (
    SELECT site_id, report_date, cases AS y,
           report_date - min(report_date) OVER (PARTITION BY site_id) AS x
    FROM current_reports
    WHERE site_id IS NOT NULL AND report_date IS NOT NULL AND cases IS NOT NULL
)
SELECT site_id, min(report_date) AS first_day, count(*) AS n_points,
       if(max(x) > 0, regr_slope(y, x), NULL) AS slope,
       if(max(x) > 0, regr_intercept(y, x), NULL) AS intercept
FROM points GROUP BY site_id
