WITH reports AS (
    SELECT report_date, (min(issued_at) OVER (PARTITION BY report_id))::DATE AS first_day
    FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), delays AS (
    SELECT date_trunc('week', report_date)::DATE AS week_start,
           (first_day - report_date)::INT AS delay_days,
           cume_dist() OVER (PARTITION BY week_start ORDER BY delay_days) AS share_in
    FROM reports WHERE report_date IS NOT NULL
)
SELECT week_start, delay_days, count(*) AS n_reports, share_in FROM delays GROUP BY ALL
