SELECT vehicle_id, min(timestep_time)::BIGINT AS first_time, max(timestep_time)::BIGINT AS last_time,
       count(*) AS seconds_seen,
       first(vehicle_lane ORDER BY timestep_time) FILTER (vehicle_lane IS NOT NULL) AS first_lane,
       last(vehicle_lane ORDER BY timestep_time) FILTER (vehicle_lane IS NOT NULL) AS last_lane,
       max(vehicle_odometer) - min(vehicle_odometer) AS distance,
       avg(vehicle_speed) AS avg_speed, max(vehicle_speed) AS max_speed,
       sum(vehicle_co2) AS co2, sum(vehicle_fuel) AS fuel,
       count(*) FILTER (vehicle_speed < 0.1) AS standing_seconds
FROM {{identified_observations}}
GROUP BY vehicle_id
