WITH cells AS (
    SELECT location_id, hour_index, count(*) AS vehicle_seconds, sum(known_pollution) AS pollution,
           10 * log10(avg(pow(10, vehicle_noise / 10))) AS noise_level
    FROM {{identified_observations}}
    WHERE location_id IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, c.pollution / nullif(sum(c.pollution) OVER (PARTITION BY c.hour_index), 0) AS hour_share,
       p.pollution AS previous_pollution
FROM cells c LEFT JOIN cells p ON p.location_id = c.location_id AND p.hour_index = c.hour_index - 1
