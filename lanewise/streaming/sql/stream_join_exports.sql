SELECT vehicle_lane, floor(timestep_time / 60)::INTEGER AS minute_index, count(*) AS vehicle_seconds,
       avg(vehicle_speed) AS avg_speed, sum(vehicle_co2) AS co2, sum(vehicle_nox) AS nox
FROM (SELECT DISTINCT * FROM motion_export)
JOIN (SELECT DISTINCT * FROM emission_export) USING (vehicle_id, timestep_time)
WHERE vehicle_lane IS NOT NULL
GROUP BY ALL
