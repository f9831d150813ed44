SELECT region_id, rate_month, line_no,
       if(isfinite(unemployment), unemployment, NULL) AS unemployment,
       count(*) OVER lines AS n_lines
FROM unemployment_rates
WHERE region_id IS NOT NULL AND rate_month IS NOT NULL
WINDOW lines AS (PARTITION BY region_id, rate_month)
QUALIFY line_no = max(line_no) OVER lines
