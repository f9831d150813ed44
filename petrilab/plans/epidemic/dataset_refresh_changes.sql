WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), old_reports AS (
    SELECT * FROM case_reports WHERE issued_at < TIMESTAMP '2020-05-01'
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), old_totals AS (
    SELECT county_id, report_date, sum(coalesce(cases, 0))::BIGINT AS old_cases
    FROM old_reports GROUP BY ALL
), new_totals AS (
    SELECT county_id, report_date, sum(coalesce(cases, 0))::BIGINT AS new_cases
    FROM current_reports GROUP BY ALL
)
SELECT county_id, report_date,
       CASE WHEN old_cases IS NULL THEN 'added' WHEN new_cases IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       old_cases, new_cases
FROM old_totals FULL JOIN new_totals USING (county_id, report_date)
WHERE county_id IS NOT NULL AND report_date IS NOT NULL AND old_cases IS DISTINCT FROM new_cases
