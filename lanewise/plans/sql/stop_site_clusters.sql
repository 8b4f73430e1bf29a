WITH RECURSIVE standing AS (
    SELECT vehicle_id, vehicle_x AS x, vehicle_y AS y, dense_rank() OVER (ORDER BY vehicle_x, vehicle_y) AS spot
    FROM {{identified_observations}}
    WHERE location_id IS NOT NULL AND vehicle_speed < 0.1
), places AS (
    SELECT DISTINCT spot, x, y FROM standing
), near AS (
    SELECT p.spot AS a, q.spot AS b
    FROM places p JOIN places q ON sqrt(((p.x - q.x) * 81000) ** 2 + ((p.y - q.y) * 111000) ** 2) <= 15
), dense AS (
    SELECT a AS spot FROM near JOIN standing ON spot = b GROUP BY a HAVING count(DISTINCT vehicle_id) >= 3
), reached(spot, site) AS (
    SELECT spot, spot FROM dense
    UNION
    SELECT b, site FROM reached JOIN near ON a = spot WHERE site < b AND b IN (SELECT spot FROM dense)
)
SELECT arg_min(x, spot) AS anchor_x, arg_min(y, spot) AS anchor_y, count(DISTINCT spot) AS spots,
       count(*) AS standing_seconds, count(DISTINCT vehicle_id) AS vehicles,
       avg(x) AS center_x, avg(y) AS center_y
FROM standing JOIN (SELECT spot, min(site) AS site FROM reached GROUP BY spot) USING (spot)
GROUP BY site
