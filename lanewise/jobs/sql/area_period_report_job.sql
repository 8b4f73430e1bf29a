SELECT m.measure, max(value) AS max_value, min(value) AS min_value, avg(value) AS avg_value,
       stddev_samp(value) AS std_value, count(o.measure) AS row_count
FROM (VALUES ('speed'), ('angle'), ('pos')) m(measure)
LEFT JOIN {{measured_observations}} o
       ON o.measure = m.measure
      AND vehicle_x > 21.895337e0 - 0.01e0 AND vehicle_x < 21.895337e0 + 0.01e0
      AND vehicle_y > 43.321110e0 - 0.01e0 AND vehicle_y < 43.321110e0 + 0.01e0
      AND timestep_time > 300 AND timestep_time < 354
GROUP BY ALL
