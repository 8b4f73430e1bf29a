WITH used AS (
    SELECT * FROM {{decoded_messages}} WHERE location_id IS NOT NULL AND vehicle_speed IS NOT NULL
), fastest AS (
    SELECT DISTINCT ON (start_time, location_id) * FROM used ORDER BY vehicle_speed DESC, msg_offset
), slowest AS (
    SELECT DISTINCT ON (start_time, location_id) * FROM used ORDER BY vehicle_speed, msg_offset
)
SELECT start_time, end_time, location_id,
       f.msg_offset AS fastest_offset, f.vehicle_id AS fastest_vehicle, f.vehicle_speed AS fastest_speed,
       f.vehicle_x AS fastest_x, f.vehicle_y AS fastest_y,
       s.msg_offset AS slowest_offset, s.vehicle_id AS slowest_vehicle, s.vehicle_speed AS slowest_speed,
       s.vehicle_x AS slowest_x, s.vehicle_y AS slowest_y
FROM fastest f JOIN slowest s USING (start_time, end_time, location_id)
