SELECT vehicle_id, timestep_time::BIGINT AS timestep_time, vehicle_lane, lead(vehicle_id) OVER ahead AS leader_id,
       lead(vehicle_pos) OVER ahead - vehicle_pos AS gap,
       CASE WHEN vehicle_speed > 0 THEN gap / vehicle_speed END AS headway,
       CASE WHEN vehicle_speed > lead(vehicle_speed) OVER ahead
            THEN gap / (vehicle_speed - lead(vehicle_speed) OVER ahead) END AS time_to_collision
FROM {{identified_observations}}
WHERE vehicle_lane IS NOT NULL AND vehicle_pos IS NOT NULL
WINDOW ahead AS (PARTITION BY vehicle_lane, timestep_time ORDER BY vehicle_pos, vehicle_id)
QUALIFY leader_id IS NOT NULL
