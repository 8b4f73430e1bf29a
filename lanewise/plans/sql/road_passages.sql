-- The first second of each unbroken stay of a vehicle on a road, numbered along the vehicle's trip.
SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY timestep_time) AS passage_no
FROM (
    SELECT vehicle_id, timestep_time, road
    FROM {{identified_observations}}
    WHERE road IS NOT NULL
    QUALIFY road IS DISTINCT FROM lag(road) OVER (PARTITION BY vehicle_id ORDER BY timestep_time)
)
