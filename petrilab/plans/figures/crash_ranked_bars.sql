WITH present AS (
    SELECT record_id, abbrev, if(isfinite(total), total, NULL) AS total,
           if(isfinite(alcohol), alcohol, NULL) AS alcohol
    FROM crash_rates WHERE abbrev IS NOT NULL
), sections AS (
    SELECT *, row_number() OVER (ORDER BY total DESC NULLS LAST, record_id) AS place FROM present
)
SELECT abbrev, (row_number() OVER (ORDER BY min(place)))::INT AS bar_rank, count(*) AS n_rows,
       avg(total) AS mean_total, avg(alcohol) AS mean_alcohol
FROM sections GROUP BY abbrev
