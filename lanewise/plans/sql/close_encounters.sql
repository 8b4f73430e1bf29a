WITH moving AS (SELECT * FROM {{identified_observations}} WHERE vehicle_speed >= 0.1),
pairs AS (
    SELECT a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b, timestep_time,
           sqrt(((a.vehicle_x - b.vehicle_x) * 81000) ** 2 + ((a.vehicle_y - b.vehicle_y) * 111000) ** 2) AS metres
    FROM moving a JOIN moving b USING (timestep_time)
    WHERE a.vehicle_id < b.vehicle_id AND a.vehicle_lane <> b.vehicle_lane
)
SELECT vehicle_a, vehicle_b, count(*) AS seconds, min(timestep_time)::BIGINT AS first_time,
       max(timestep_time)::BIGINT AS last_time, min(metres) AS min_distance
FROM pairs
WHERE metres <= 10
GROUP BY ALL
