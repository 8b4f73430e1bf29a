SELECT vehicle_lane, n AS speed_count,
       speeds[(15 * n + 99) // 100] AS p15, speeds[(50 * n + 99) // 100] AS p50,
       speeds[(85 * n + 99) // 100] AS p85, speeds[(95 * n + 99) // 100] AS p95
FROM (
    SELECT vehicle_lane, count(*) AS n, list(vehicle_speed ORDER BY vehicle_speed) AS speeds
    FROM {{identified_observations}}
    WHERE vehicle_lane IS NOT NULL AND vehicle_speed IS NOT NULL
    GROUP BY vehicle_lane
)
