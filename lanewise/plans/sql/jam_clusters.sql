WITH RECURSIVE standing AS (
    SELECT vehicle_id, {'m': minute_index, 'x': cell_x, 'y': cell_y} AS box
    FROM {{identified_observations}}
    WHERE location_id IS NOT NULL AND vehicle_speed < 0.1
), jammed AS (
    SELECT box FROM standing GROUP BY box HAVING count(*) >= 10
), touching AS (
    SELECT p.box AS a, q.box AS b
    FROM jammed p
    JOIN jammed q ON q.box.m BETWEEN p.box.m - 1 AND p.box.m + 1
                 AND abs(p.box.x - q.box.x) <= 1 AND abs(p.box.y - q.box.y) <= 1
), reached(box, jam) AS (
    SELECT box, box FROM jammed
    UNION
    SELECT b, jam FROM reached JOIN touching ON a = box WHERE jam < b
)
SELECT jam.m AS first_minute, jam.x AS cell_x, jam.y AS cell_y, max(box.m) AS last_minute,
       count(DISTINCT box) AS boxes, count(*) AS standing_seconds, count(DISTINCT vehicle_id) AS vehicles
FROM standing JOIN (SELECT box, min(jam) AS jam FROM reached GROUP BY box) USING (box)
GROUP BY ALL
