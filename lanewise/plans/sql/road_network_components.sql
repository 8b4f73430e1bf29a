WITH RECURSIVE roads AS (
    SELECT road, count(*) AS row_count FROM {{identified_observations}} WHERE road IS NOT NULL GROUP BY road
), links AS (
    SELECT DISTINCT unnest([from_road, to_road]) AS a, unnest([to_road, from_road]) AS b FROM {{road_moves}}
), reached(road, component) AS (
    SELECT road, road FROM roads
    UNION
    SELECT b, component FROM reached JOIN links ON a = road WHERE component < b
)
SELECT road, component, count(*) OVER piece AS component_roads,
       sum(row_count) OVER piece::BIGINT AS component_seconds
FROM roads JOIN (SELECT road, min(component) AS component FROM reached GROUP BY road) USING (road)
WINDOW piece AS (PARTITION BY component)
