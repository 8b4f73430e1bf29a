WITH known AS (
    SELECT vehicle_id, timestep_time::BIGINT AS t, vehicle_lane, vehicle_x AS x, vehicle_y AS y, vehicle_speed AS v
    FROM {{identified_observations}}
    WHERE location_id IS NOT NULL AND vehicle_speed IS NOT NULL
), holes AS (
    SELECT *, lead({'t': t, 'x': x, 'y': y, 'v': v}) OVER (PARTITION BY vehicle_id ORDER BY t) AS n
    FROM known
)
SELECT vehicle_id, t AS timestep_time, vehicle_lane, x AS vehicle_x, y AS vehicle_y, v AS vehicle_speed,
       false AS filled
FROM known
UNION ALL
SELECT vehicle_id, t + k, vehicle_lane, x + (n.x - x) * k / (n.t - t), y + (n.y - y) * k / (n.t - t),
       v + (n.v - v) * k / (n.t - t), true
FROM (SELECT *, unnest(range(1, n.t - t)) AS k FROM holes WHERE n.t - t BETWEEN 2 AND 10)
