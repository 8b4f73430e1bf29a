WITH stays AS {{road_passages}},
timed AS (
    SELECT a.road, (b.timestep_time - a.timestep_time)::BIGINT AS duration
    FROM stays a JOIN stays b ON b.vehicle_id = a.vehicle_id AND b.passage_no = a.passage_no + 1
    WHERE a.passage_no > 1
)
SELECT road, count(*) AS passages, min(duration) AS min_seconds, avg(duration) AS avg_seconds,
       max(duration) AS max_seconds,
       list(duration ORDER BY duration)[(50 * passages + 99) // 100] AS p50_seconds,
       list(duration ORDER BY duration)[(95 * passages + 99) // 100] AS p95_seconds
FROM timed
GROUP BY road
