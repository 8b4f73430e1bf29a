WITH RECURSIVE turns AS {{turning_movements}},
roads AS (
    SELECT road, count(*) OVER () AS n,
           (SELECT coalesce(sum(moves), 0) FROM turns WHERE to_road = road)::BIGINT AS moves_in,
           (SELECT coalesce(sum(moves), 0) FROM turns WHERE from_road = road)::BIGINT AS moves_out
    FROM (SELECT DISTINCT road FROM {{identified_observations}} WHERE road IS NOT NULL)
), flows AS (
    SELECT from_road, to_road, share FROM turns
    UNION ALL SELECT road, road, 0 FROM roads
    UNION ALL SELECT road, unnest((SELECT list(road) FROM roads)), 1 / n FROM roads WHERE moves_out = 0
), scores(step, road, n, score) AS (
    SELECT 0, road, n, 1 / n FROM roads
    UNION ALL
    SELECT step + 1, to_road, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN flows ON from_road = road
    WHERE step < 20
    GROUP BY step, to_road, n
)
SELECT road, moves_in, moves_out, score FROM roads JOIN scores USING (road) WHERE step = 20
