WITH trips AS (
    SELECT min(hour_index) AS hour_index, arg_min(location_id, timestep_time) AS origin,
           arg_max(location_id, timestep_time) AS destination, max(timestep_time) - min(timestep_time) AS duration
    FROM {{identified_observations}}
    WHERE location_id IS NOT NULL
    GROUP BY vehicle_id
)
SELECT hour_index, origin, destination, count(*) AS trips, avg(duration) AS avg_seconds,
       max(duration)::BIGINT AS max_seconds
FROM trips
GROUP BY ALL
