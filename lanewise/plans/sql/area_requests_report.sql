WITH asked AS (
    SELECT *, unnest(['speed', 'angle', 'pos']) AS measure,
           CASE area_size WHEN 'MEDIUM' THEN 0.01e0 WHEN 'LARGE' THEN 0.02e0 WHEN 'ENORMOUS' THEN 0.05e0
                          ELSE 0.005e0 END AS reach
    FROM area_requests
), answered AS (
    SELECT request_id, measure, max(value) AS max_value, min(value) AS min_value, avg(value) AS avg_value,
           stddev_samp(value) AS std_value, count(*) AS row_count
    FROM asked JOIN {{measured_observations}} USING (measure)
    WHERE vehicle_x > center_x - reach AND vehicle_x < center_x + reach
      AND vehicle_y > center_y - reach AND vehicle_y < center_y + reach
      AND (period_start IS NULL OR period_length IS NULL
           OR (timestep_time > period_start AND timestep_time < period_start + period_length))
    GROUP BY ALL
)
SELECT request_id, measure, max_value, min_value, avg_value, std_value, coalesce(row_count, 0) AS row_count
FROM asked LEFT JOIN answered USING (request_id, measure)
