SELECT CAST(timestep_time AS BIGINT) AS timestep_time, vehicle_id, vehicle_speed * 3.6e0 AS vehicle_speed,
       vehicle_x, vehicle_y, vehicle_co, vehicle_co2, vehicle_hc, vehicle_pmx, vehicle_noise,
       vehicle_waiting, location_id
FROM {{identified_observations}}
