WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
)
SELECT county_id, report_date,
       (sum(cases) FILTER (age_group = '0-17'))::BIGINT AS age_0_17,
       (sum(cases) FILTER (age_group = '18-44'))::BIGINT AS age_18_44,
       (sum(cases) FILTER (age_group = '45-64'))::BIGINT AS age_45_64,
       (sum(cases) FILTER (age_group = '65+'))::BIGINT AS age_65_up,
       (sum(cases) FILTER (
           coalesce(age_group, '') NOT IN ('0-17', '18-44', '45-64', '65+')
       ))::BIGINT AS age_other
FROM current_reports GROUP BY ALL
