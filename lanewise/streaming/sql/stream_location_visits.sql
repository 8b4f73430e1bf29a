WITH marked AS (
    SELECT *, coalesce(sent_at - lag(sent_at) OVER (PARTITION BY vehicle_id, location_id ORDER BY sent_at)
                       > INTERVAL 30 SECONDS, true) AS opens
    FROM {{decoded_messages}}
    WHERE vehicle_id IS NOT NULL AND location_id IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY vehicle_id, location_id ORDER BY sent_at) AS visit
    FROM marked
)
SELECT vehicle_id, location_id, min(sent_at) AS first_seen, max(sent_at) AS last_seen,
       count(*) AS message_count, avg(vehicle_speed) AS avg_speed
FROM numbered
GROUP BY vehicle_id, location_id, visit
