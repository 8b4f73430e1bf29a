SELECT vehicle_lane, min(vehicle_speed) AS min_speed, max(vehicle_speed) AS max_speed,
       avg(vehicle_speed) AS avg_speed, stddev_samp(vehicle_speed) AS std_speed,
       max(vehicle_pos) AS street_length, avg(vehicle_pos) AS avg_pos, stddev_samp(vehicle_pos) AS std_pos
FROM observations
GROUP BY vehicle_lane
