-- Each change of road between two readings of a vehicle that are one second apart.
WITH used AS {{identified_observations}}
SELECT a.vehicle_id, a.road AS from_road, b.road AS to_road, b.vehicle_speed AS entry_speed
FROM used a JOIN used b ON b.vehicle_id = a.vehicle_id AND b.timestep_time = a.timestep_time + 1
WHERE a.road <> b.road
