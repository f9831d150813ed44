WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), weekly AS (
    SELECT date_trunc('week', report_date)::DATE AS week_start, list(DISTINCT site_id) AS sites
    FROM current_reports WHERE site_id IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
           AS week_start
    FROM weekly
), compared AS (
    SELECT week_start, coalesce(sites, []) AS present,
           coalesce(lag(sites) OVER (ORDER BY week_start), []) AS previous
    FROM calendar LEFT JOIN weekly USING (week_start)
)
SELECT week_start, len(list_intersect(present, previous)) AS n_kept,
       len(present) - n_kept AS n_began, len(previous) - n_kept AS n_stopped
FROM compared
