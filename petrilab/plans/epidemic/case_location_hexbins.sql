WITH current_reports AS (
    SELECT * FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY issued_at DESC) = 1
), nearby_rows AS (
    SELECT *, (latitude / (sqrt(3) / 4))::INT + unnest([-1, 0, 1]) AS hex_row
    FROM current_reports
    WHERE isfinite(longitude + latitude) AND abs(longitude) <= 180 AND abs(latitude) <= 90
), nearby_cells AS (
    SELECT *, (2 * longitude)::INT + unnest([-1, 0, 1]) AS hex_col FROM nearby_rows
), nearest AS (
    SELECT *, (0.5 * hex_col + 0.25 * abs(hex_row % 2))::DOUBLE AS x, hex_row * sqrt(3) / 4 AS y
    FROM nearby_cells
    QUALIFY row_number() OVER (
        PARTITION BY report_id
        ORDER BY (longitude - x) ^ 2 + (latitude - y) ^ 2, hex_row, hex_col
    ) = 1
)
SELECT hex_row, hex_col, x, y, count(*) AS n_reports, sum(coalesce(cases, 0))::BIGINT AS cases
FROM nearest GROUP BY ALL
