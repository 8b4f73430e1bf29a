SELECT *, floor(timestep_time / 3600) AS sim_hour
FROM (SELECT DISTINCT * FROM motion_export WHERE vehicle_id IS NOT NULL)
LEFT JOIN (SELECT DISTINCT * FROM emission_export) USING (vehicle_id, timestep_time)
