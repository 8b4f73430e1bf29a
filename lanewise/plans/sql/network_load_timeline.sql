WITH used AS {{identified_observations}},
trips AS (SELECT min(minute_index) AS first_minute, max(minute_index) AS last_minute FROM used GROUP BY vehicle_id),
minutes AS (SELECT unnest(generate_series(min(minute_index), max(minute_index)))::INTEGER AS m FROM used)
SELECT m AS minute_index,
       (SELECT count(DISTINCT vehicle_id) FROM used WHERE used.minute_index = m) AS vehicles,
       (SELECT count(*) FROM trips WHERE first_minute = m) AS started,
       (SELECT count(*) FROM trips WHERE last_minute = m) AS finished,
       (SELECT count(*) FROM trips WHERE first_minute <= m AND last_minute > m) AS on_road,
       (SELECT avg(vehicle_speed) FROM used WHERE used.minute_index = m) AS avg_speed,
       (SELECT avg(vehicle_speed) FROM used WHERE used.minute_index BETWEEN m - 14 AND m) AS avg_speed_15min
FROM minutes
