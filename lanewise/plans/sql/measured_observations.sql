-- Every observation three times, once with each measure of the area reports as its value.
SELECT timestep_time, vehicle_x, vehicle_y,
       unnest(['speed', 'angle', 'pos']) AS measure,
       unnest([vehicle_speed, vehicle_angle, vehicle_pos]) AS value
FROM observations
