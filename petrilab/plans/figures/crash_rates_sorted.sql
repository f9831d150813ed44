SELECT record_id, row_number() OVER (ORDER BY total DESC NULLS LAST, record_id) AS position,
       abbrev, total
FROM (SELECT record_id, abbrev, if(isfinite(total), total, NULL) AS total FROM crash_rates)
