WITH totals AS (
    SELECT start_time, end_time, location_id, max(vehicle_speed) AS max_speed, min(vehicle_speed) AS min_speed,
           avg(vehicle_speed) AS avg_speed, avg(vehicle_waiting) AS avg_waiting, count(*) AS count,
           round(sum(known_pollution), 2) AS total,
           row_number() OVER (PARTITION BY start_time ORDER BY count DESC, location_id) AS by_count,
           row_number() OVER (PARTITION BY start_time ORDER BY total DESC, location_id) AS by_total
    FROM {{decoded_messages}}
    WHERE location_id IS NOT NULL
    GROUP BY start_time, end_time, location_id
)
SELECT * EXCLUDE (total, by_count, by_total),
       CASE WHEN by_count <= 3 THEN by_count::INTEGER END AS visit_rank,
       CASE WHEN by_total <= 3 THEN by_total::INTEGER END AS pollution_rank,
       CASE WHEN by_total <= 3 THEN total END AS pollution
FROM totals
