SELECT *
FROM observations
WHERE vehicle_x > 21.895337e0 - 0.01e0 AND vehicle_x < 21.895337e0 + 0.01e0
  AND vehicle_y > 43.321110e0 - 0.01e0 AND vehicle_y < 43.321110e0 + 0.01e0
  AND timestep_time > 300 AND timestep_time < 7500
