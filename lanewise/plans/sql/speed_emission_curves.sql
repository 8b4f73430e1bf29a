SELECT vehicle_eclass, (2 * floor(vehicle_speed / 2))::INTEGER AS speed_band,
       CASE WHEN vehicle_acceleration < -0.5 THEN 'braking'
            WHEN vehicle_acceleration > 0.5 THEN 'accelerating' ELSE 'steady' END AS phase,
       count(*) AS vehicle_seconds, avg(vehicle_co2) AS avg_co2, stddev_samp(vehicle_co2) AS std_co2,
       avg(vehicle_nox) AS avg_nox, sum(vehicle_co2) / nullif(sum(vehicle_speed), 0) AS co2_g_per_km
FROM {{identified_observations}}
WHERE vehicle_eclass IS NOT NULL AND vehicle_speed + vehicle_acceleration + vehicle_co2 IS NOT NULL
GROUP BY ALL
