WITH losses AS (
    SELECT hour_index, vehicle_lane, p85 AS free_speed, count(*) AS vehicle_seconds,
           sum(CASE WHEN vehicle_speed < p85 THEN 1 - vehicle_speed / p85 ELSE 0 END) AS lost_seconds
    FROM {{identified_observations}} JOIN {{lane_speed_percentiles}} USING (vehicle_lane)
    WHERE vehicle_speed IS NOT NULL AND p85 > 0
    GROUP BY ALL
)
SELECT hour_index,
       row_number() OVER (PARTITION BY hour_index ORDER BY round(lost_seconds, 6) DESC, vehicle_lane)::INTEGER
           AS rank,
       vehicle_lane, free_speed, vehicle_seconds, lost_seconds
FROM losses
QUALIFY rank <= 10
