SELECT msg_offset, sent_at, status, timestep_time, vehicle_id, vehicle_speed, vehicle_x, vehicle_y,
       vehicle_co, vehicle_co2, vehicle_hc, vehicle_pmx, vehicle_noise, vehicle_waiting, location_id
FROM {{decoded_messages}}
