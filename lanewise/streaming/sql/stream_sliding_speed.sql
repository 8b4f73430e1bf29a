WITH spread AS (
    SELECT unnest(generate_series(start_time - INTERVAL 50 SECONDS, start_time, INTERVAL 10 SECONDS)) AS opens,
           location_id, vehicle_speed
    FROM {{decoded_messages}}
    WHERE location_id IS NOT NULL AND vehicle_speed IS NOT NULL
)
SELECT opens AS start_time, opens + INTERVAL 60 SECONDS AS end_time, location_id, count(*) AS message_count,
       avg(vehicle_speed) AS avg_speed, stddev_samp(vehicle_speed) AS std_speed,
       avg((vehicle_speed < 0.36)::INTEGER) AS standing_share
FROM spread
GROUP BY ALL
