SELECT CASE grouping(vehicle_type, vehicle_eclass) WHEN 0 THEN 'class' WHEN 1 THEN 'type' ELSE 'all' END AS grain,
       vehicle_type, vehicle_eclass, count(DISTINCT vehicle_id) AS vehicles,
       coalesce(sum(vehicle_speed), 0) / 1000 AS km, coalesce(sum(vehicle_co2), 0) / 1000 AS co2_g,
       coalesce(sum(vehicle_co), 0) / 1000 AS co_g, coalesce(sum(vehicle_hc), 0) / 1000 AS hc_g,
       coalesce(sum(vehicle_nox), 0) / 1000 AS nox_g, coalesce(sum(vehicle_pmx), 0) / 1000 AS pmx_g,
       coalesce(sum(vehicle_fuel), 0) / 1000 AS fuel_g,
       coalesce(sum(vehicle_electricity), 0) / 1000 AS electricity_kwh,
       sum(vehicle_co2) FILTER (vehicle_speed IS NOT NULL)
           / nullif(sum(vehicle_speed) FILTER (vehicle_co2 IS NOT NULL), 0) AS co2_g_per_km
FROM {{identified_observations}}
GROUP BY ROLLUP (vehicle_type, vehicle_eclass)
HAVING count(*) > 0
