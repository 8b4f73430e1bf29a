(SELECT 'longest_waiting_lane' AS finding, NULL::DOUBLE AS sim_hour, vehicle_lane,
        avg(vehicle_waiting) AS mean_waiting, NULL::BIGINT AS max_count
 FROM observations WHERE vehicle_waiting IS NOT NULL
 GROUP BY vehicle_lane ORDER BY mean_waiting DESC, vehicle_lane NULLS FIRST LIMIT 1)
UNION ALL
(SELECT 'longest_waiting_hour', sim_hour, NULL, avg(vehicle_waiting) AS mean_waiting, NULL
 FROM observations WHERE vehicle_waiting IS NOT NULL
 GROUP BY sim_hour ORDER BY mean_waiting DESC, sim_hour NULLS FIRST LIMIT 1)
UNION ALL
(SELECT 'busiest_lane', sim_hour, vehicle_lane, NULL, count(*)
 FROM observations WHERE sim_hour IS NOT NULL
 GROUP BY sim_hour, vehicle_lane QUALIFY count(*) = max(count(*)) OVER (PARTITION BY sim_hour))
