WITH panels AS (
    SELECT *, row_number() OVER (ORDER BY walk_id) - 1 AS panel
    FROM walks WHERE len(increments) > 0
), steps AS (
    SELECT walk_id, panel, coalesce(increments[1], 0) AS first_move,
           unnest(range(len(increments)))::INT AS step, unnest(increments) AS move
    FROM panels
)
SELECT walk_id, step,
       (sum(coalesce(move, 0)) OVER (PARTITION BY walk_id ORDER BY step) - first_move)::BIGINT
           AS position,
       panel // 4 AS panel_row, (panel % 4)::INT AS panel_col
FROM steps
