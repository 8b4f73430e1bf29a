SELECT timestep_time, vehicle_id, vehicle_speed, vehicle_x, vehicle_y, vehicle_co, vehicle_co2, vehicle_hc,
       vehicle_pmx, vehicle_noise, vehicle_waiting, location_id,
       vehicle_co2 + vehicle_co + vehicle_hc + vehicle_pmx + vehicle_noise AS pollution_score,
       (pollution_score >= 2700)::INTEGER + (pollution_score >= 5000)::INTEGER AS pollution_index,
       (pollution_index >= 1)::INTEGER AS label
FROM {{typed_readings}}
