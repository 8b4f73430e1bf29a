SELECT 10 * floor(timestep_time / 10) AS window_start, location_id, count(*) AS count,
       min(vehicle_speed) AS min_speed, max(vehicle_speed) AS max_speed, avg(vehicle_speed) AS avg_speed,
       avg(vehicle_waiting) AS avg_waiting,
       round(sum(coalesce(vehicle_co2, 0) + coalesce(vehicle_co, 0) + coalesce(vehicle_hc, 0)
                 + coalesce(vehicle_pmx, 0) + coalesce(vehicle_noise, 0)), 2) AS pollution,
       row_number() OVER (PARTITION BY window_start ORDER BY count DESC, location_id)::INTEGER AS visit_rank,
       row_number() OVER (PARTITION BY window_start ORDER BY pollution DESC, location_id)::INTEGER
           AS pollution_rank
FROM {{typed_readings}}
WHERE location_id IS NOT NULL AND timestep_time IS NOT NULL
GROUP BY window_start, location_id
