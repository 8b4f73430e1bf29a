WITH stays AS {{road_passages}},
corridors AS (
    SELECT a.road AS road_1, b.road AS road_2, c.road AS road_3,
           count(DISTINCT a.vehicle_id) AS vehicles, count(*) AS traversals
    FROM stays a
    JOIN stays b ON b.vehicle_id = a.vehicle_id AND b.passage_no = a.passage_no + 1
    JOIN stays c ON c.vehicle_id = a.vehicle_id AND c.passage_no = a.passage_no + 2
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY vehicles DESC, traversals DESC, road_1, road_2, road_3)::INTEGER AS rank, *
FROM corridors
QUALIFY rank <= 100
