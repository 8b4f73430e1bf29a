SELECT vehicle_lane, (25 * floor(vehicle_pos / 25))::BIGINT AS stretch_start,
       row_number() OVER (PARTITION BY vehicle_lane ORDER BY stretch_start)::INTEGER AS point_no,
       count(*) AS row_count,
       list(vehicle_x ORDER BY vehicle_x)[(row_count + 1) // 2] AS x,
       list(vehicle_y ORDER BY vehicle_y)[(row_count + 1) // 2] AS y
FROM {{identified_observations}}
WHERE vehicle_lane IS NOT NULL AND vehicle_pos IS NOT NULL AND location_id IS NOT NULL
GROUP BY vehicle_lane, stretch_start
