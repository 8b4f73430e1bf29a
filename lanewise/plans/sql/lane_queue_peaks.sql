SELECT vehicle_lane, hour_index, count(*) AS peak_queue, timestep_time::BIGINT AS peak_time,
       min(vehicle_pos) AS tail_pos, max(vehicle_pos) AS head_pos,
       count(*) OVER (PARTITION BY vehicle_lane, hour_index) AS queue_seconds
FROM {{identified_observations}}
WHERE vehicle_lane IS NOT NULL AND vehicle_speed < 0.1
GROUP BY vehicle_lane, hour_index, timestep_time
QUALIFY row_number() OVER (PARTITION BY vehicle_lane, hour_index ORDER BY count(*) DESC, timestep_time) = 1
