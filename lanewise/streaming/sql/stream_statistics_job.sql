SELECT location_id, avg(vehicle_speed) AS avg_vehicle_speed, min(vehicle_speed) AS min_vehicle_speed,
       max(vehicle_speed) AS max_vehicle_speed, count(*) AS count, start_time, end_time
FROM {{decoded_messages}}
GROUP BY ALL
