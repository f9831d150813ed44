WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
)
SELECT report_id, issued_at, (sum(tests) OVER feed)::BIGINT AS total_tests,
       (sum(cases) OVER feed)::BIGINT AS total_cases,
       (sum(deaths) OVER feed)::BIGINT AS total_deaths
FROM current_reports
WINDOW feed AS (ORDER BY issued_at, report_id)
