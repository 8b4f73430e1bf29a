SELECT start_time, end_time, timestep_time, vehicle_id, max(vehicle_speed) OVER place AS vehicle_speed,
       vehicle_x, vehicle_y, vehicle_co, vehicle_co2, vehicle_hc, vehicle_pmx, vehicle_noise,
       vehicle_waiting, location_id
FROM {{decoded_messages}}
WHERE location_id IS NOT NULL
WINDOW place AS (PARTITION BY start_time, location_id)
QUALIFY msg_offset = min(msg_offset) OVER place
