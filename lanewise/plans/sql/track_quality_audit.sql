SELECT vehicle_id, timestep_time::BIGINT AS from_time, lead(timestep_time) OVER track::BIGINT AS to_time,
       to_time - from_time - 1 AS missing_seconds,
       sqrt(((lead(vehicle_x) OVER track - vehicle_x) * 81000) ** 2
            + ((lead(vehicle_y) OVER track - vehicle_y) * 111000) ** 2) AS metres,
       metres / (to_time - from_time) > 70 AS is_jump
FROM {{identified_observations}}
WHERE location_id IS NOT NULL
WINDOW track AS (PARTITION BY vehicle_id ORDER BY timestep_time)
QUALIFY missing_seconds > 0 OR is_jump
