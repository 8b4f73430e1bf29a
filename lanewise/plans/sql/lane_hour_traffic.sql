SELECT ['lane_hour', 'lane', 'hour', 'all'][1 + grouping(vehicle_lane, sim_hour)] AS grain,
       vehicle_lane, sim_hour, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicles,
       avg(vehicle_speed) AS avg_speed, avg(vehicle_waiting) AS mean_waiting
FROM observations
GROUP BY CUBE (vehicle_lane, sim_hour)
HAVING count(*) > 0
