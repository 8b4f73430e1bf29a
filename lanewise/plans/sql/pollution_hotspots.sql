WITH cells AS (
    SELECT cell_x, cell_y, sum(known_pollution) AS pollution
    FROM {{identified_observations}}
    WHERE location_id IS NOT NULL
    GROUP BY ALL
), blocks AS (
    SELECT c.*, round(sum(n.pollution), 2) AS block_pollution, count(*)::INTEGER AS block_cells
    FROM cells c
    JOIN cells n ON n.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1 AND abs(n.cell_y - c.cell_y) <= 1
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY block_pollution DESC, cell_x, cell_y)::INTEGER AS rank
FROM blocks b
WHERE NOT EXISTS (
    SELECT 1 FROM blocks n
    WHERE abs(n.cell_x - b.cell_x) <= 1 AND abs(n.cell_y - b.cell_y) <= 1
      AND n.block_pollution > b.block_pollution
)
