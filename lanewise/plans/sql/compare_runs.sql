WITH seconds AS (
    SELECT 'a' AS run, vehicle_id, timestep_time, vehicle_lane, vehicle_speed FROM observations
    UNION
    SELECT 'b', vehicle_id, timestep_time, vehicle_lane, vehicle_speed FROM motion_export
), vehicles AS (
    SELECT regexp_replace(vehicle_lane, '_[0-9]+$', '') AS road,
           avg(vehicle_speed) FILTER (run = 'a') AS a, avg(vehicle_speed) FILTER (run = 'b') AS b
    FROM seconds
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY road, vehicle_id
), roads AS (
    SELECT road, count(a) AS vehicles_a, count(b) AS vehicles_b, avg(a) AS speed_a, avg(b) AS speed_b,
           sqrt(var_samp(a) / count(a) + var_samp(b) / count(b)) AS standard_error
    FROM vehicles
    GROUP BY road
)
SELECT *, CASE WHEN least(vehicles_a, vehicles_b) < 5 THEN 'unclear'
               WHEN speed_b - speed_a > 2 * standard_error + 1e-6 THEN 'faster'
               WHEN speed_a - speed_b > 2 * standard_error + 1e-6 THEN 'slower'
               ELSE 'unclear' END AS verdict
FROM roads
