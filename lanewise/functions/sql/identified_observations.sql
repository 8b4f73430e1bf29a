-- One row per vehicle and second, with the derived columns that many statements share.
SELECT DISTINCT *,
       CAST(floor(timestep_time / 3600) AS INTEGER) AS hour_index,
       CAST(floor(timestep_time / 60) AS INTEGER) AS minute_index,
       CAST(floor((vehicle_x - 21.87::DOUBLE) / 0.025::DOUBLE) AS BIGINT) || '_'
           || CAST(floor((vehicle_y - 43.28::DOUBLE) / 0.02::DOUBLE) AS BIGINT) AS location_id,
       CAST(floor(vehicle_x * 1000) AS BIGINT) AS cell_x,
       CAST(floor(vehicle_y * 1000) AS BIGINT) AS cell_y,
       regexp_replace(vehicle_lane, '_[0-9]+$', '') AS road,
       coalesce(vehicle_co2, 0) + coalesce(vehicle_co, 0) + coalesce(vehicle_hc, 0)
           + coalesce(vehicle_pmx, 0) + coalesce(vehicle_noise, 0) AS known_pollution
FROM observations
WHERE vehicle_id IS NOT NULL
