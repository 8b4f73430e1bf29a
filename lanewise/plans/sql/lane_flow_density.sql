WITH used AS (
    SELECT *, max(vehicle_pos) OVER (PARTITION BY vehicle_lane) AS street_length
    FROM {{identified_observations}}
    WHERE vehicle_lane IS NOT NULL AND vehicle_pos IS NOT NULL AND vehicle_speed IS NOT NULL
)
SELECT vehicle_lane, (300 * floor(timestep_time / 300))::BIGINT AS slot_start, street_length,
       count(*) AS vehicle_seconds, vehicle_seconds / 300 / (street_length / 1000) AS density,
       avg(vehicle_speed) * 3.6 AS speed_kmh, density * speed_kmh AS flow
FROM used
WHERE street_length > 0
GROUP BY vehicle_lane, slot_start, street_length
