WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
)
SELECT report_id,
       if(count(tests) OVER recent = 7, avg(tests) OVER recent, NULL) AS mean_tests,
       if(count(cases) OVER recent = 7, avg(cases) OVER recent, NULL) AS mean_cases
FROM current_reports
WINDOW recent AS (ORDER BY issued_at, report_id ROWS 6 PRECEDING)
