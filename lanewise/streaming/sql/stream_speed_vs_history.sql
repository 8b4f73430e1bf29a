WITH live AS (
    SELECT start_time, end_time, location_id, count(*) AS message_count, avg(vehicle_speed) AS avg_speed
    FROM {{decoded_messages}}
    WHERE location_id IS NOT NULL AND vehicle_speed IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT location_id, avg(vehicle_speed) AS usual_speed FROM labelled_readings GROUP BY location_id
)
SELECT *, CASE WHEN usual_speed > 0 THEN avg_speed / usual_speed END AS speed_ratio
FROM live LEFT JOIN usual USING (location_id)
