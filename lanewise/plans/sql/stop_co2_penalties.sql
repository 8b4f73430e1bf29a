WITH stays AS {{road_passages}},
measured AS (
    SELECT a.road, b.timestep_time - a.timestep_time AS duration, avg(vehicle_co2) * duration / 1000 AS grams,
           count(*) FILTER (vehicle_speed < 0.1) > 0 AS stopped, min(o.vehicle_eclass) AS class
    FROM stays a
    JOIN stays b ON b.vehicle_id = a.vehicle_id AND b.passage_no = a.passage_no + 1
    JOIN {{identified_observations}} o
      ON o.vehicle_id = a.vehicle_id AND o.road = a.road
     AND o.timestep_time >= a.timestep_time AND o.timestep_time < b.timestep_time
    WHERE a.passage_no > 1
    GROUP BY a.vehicle_id, a.passage_no, a.road, duration
    HAVING grams IS NOT NULL
), compared AS (
    SELECT road, stopped,
           duration - avg(duration) FILTER (NOT stopped) OVER peers AS more_seconds,
           grams - avg(grams) FILTER (NOT stopped) OVER peers AS more_grams
    FROM measured
    WINDOW peers AS (PARTITION BY road, class)
    QUALIFY bool_or(stopped) OVER peers AND bool_or(NOT stopped) OVER peers
)
SELECT road, count(*) FILTER (NOT stopped) AS free_passages, count(*) FILTER (stopped) AS stopped_passages,
       avg(more_seconds) FILTER (stopped) AS extra_seconds,
       avg(more_grams) FILTER (stopped) AS extra_co2_g,
       sum(more_grams) FILTER (stopped) AS avoidable_co2_g
FROM compared
GROUP BY road
