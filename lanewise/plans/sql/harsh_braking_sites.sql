WITH used AS {{identified_observations}},
braking AS (
    SELECT *, timestep_time - row_number() OVER (PARTITION BY vehicle_id ORDER BY timestep_time) AS run
    FROM used
    WHERE vehicle_acceleration <= -3
), spells AS (
    SELECT vehicle_id, first(vehicle_lane ORDER BY timestep_time) AS vehicle_lane,
           min(vehicle_acceleration) AS lowest
    FROM braking
    GROUP BY vehicle_id, run
)
SELECT vehicle_lane, count(*) AS event_count, count(DISTINCT vehicle_id) AS vehicles, min(lowest) AS hardest,
       vehicle_seconds, 3600 * event_count / vehicle_seconds AS events_per_hour
FROM spells JOIN (SELECT vehicle_lane, count(*) AS vehicle_seconds FROM used GROUP BY ALL) USING (vehicle_lane)
GROUP BY vehicle_lane, vehicle_seconds
