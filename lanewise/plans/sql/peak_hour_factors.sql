WITH quarters AS (
    SELECT road, (900 * floor(timestep_time / 900))::BIGINT AS opens, count(*) AS volume
    FROM {{road_passages}}
    GROUP BY ALL
)
SELECT a.road, a.opens AS peak_start, sum(b.volume)::BIGINT AS hour_volume, max(b.volume) AS quarter_volume,
       hour_volume / (4 * quarter_volume) AS peak_hour_factor
FROM quarters a JOIN quarters b ON b.road = a.road AND b.opens >= a.opens AND b.opens < a.opens + 3600
GROUP BY a.road, a.opens
QUALIFY row_number() OVER (PARTITION BY a.road ORDER BY hour_volume DESC, a.opens) = 1
