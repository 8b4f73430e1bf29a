SELECT from_road, to_road, count(*) AS moves, count(DISTINCT vehicle_id) AS vehicles,
       count(*) / sum(count(*)) OVER (PARTITION BY from_road) AS share, avg(entry_speed) AS avg_entry_speed
FROM {{road_moves}}
GROUP BY from_road, to_road
