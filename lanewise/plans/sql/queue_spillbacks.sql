WITH tracks AS (
    SELECT DISTINCT timestep_time::BIGINT AS t, vehicle_id, vehicle_lane AS lane, vehicle_pos AS pos, vehicle_speed,
           regexp_replace(vehicle_lane, '_[0-9]+$', '') AS road
    FROM rush_tracks
    WHERE COLUMNS(*) IS NOT NULL
), feeds AS (
    SELECT DISTINCT a.lane AS feeder, b.lane
    FROM tracks a JOIN tracks b ON b.vehicle_id = a.vehicle_id AND b.t = a.t + 1 AND b.road <> a.road
), ends AS (
    SELECT lane, max(pos) AS lane_end FROM tracks GROUP BY lane
), standing AS (
    SELECT *, pos - lag(pos) OVER (PARTITION BY lane, t ORDER BY pos) > 20 AS after_gap
    FROM tracks WHERE vehicle_speed < 0.1
), chains AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY lane, t ORDER BY pos) AS chain FROM standing
), queues AS (
    SELECT lane, t, count(*) AS size FROM chains GROUP BY lane, t, chain HAVING size >= 3 AND min(pos) <= 20
), blocked AS (
    SELECT q.lane, s.road, q.t, q.size, s.vehicle_id,
           q.t - dense_rank() OVER (PARTITION BY q.lane, s.road ORDER BY q.t) AS run
    FROM queues q
    JOIN feeds f ON f.lane = q.lane
    JOIN standing s ON s.lane = f.feeder AND s.t = q.t
    JOIN ends e ON e.lane = s.lane AND e.lane_end - s.pos <= 20
)
SELECT lane AS vehicle_lane, road AS blocked_road, min(t) AS first_time, max(t) AS last_time,
       max(size) AS peak_queue, count(DISTINCT vehicle_id) AS blocked_vehicles
FROM blocked
GROUP BY lane, road, run
