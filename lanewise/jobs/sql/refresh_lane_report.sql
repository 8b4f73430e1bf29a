SELECT vehicle_lane, count(*) AS row_count, count(added) AS added_rows, min(vehicle_speed) AS min_speed,
       max(vehicle_speed) AS max_speed, avg(vehicle_speed) AS avg_speed,
       stddev_samp(vehicle_speed) AS std_speed, max(vehicle_pos) AS street_length
FROM (SELECT * FROM observations UNION ALL BY NAME SELECT *, true AS added FROM motion_export)
GROUP BY vehicle_lane
