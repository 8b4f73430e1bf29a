WITH heard AS (
    SELECT location_id, hour_index, 10 * log10(sum(pow(10, vehicle_noise / 10))) AS level
    FROM {{identified_observations}}
    WHERE location_id IS NOT NULL AND vehicle_noise IS NOT NULL
    GROUP BY location_id, hour_index, timestep_time
)
SELECT location_id, hour_index, count(*) AS traffic_seconds, 10 * log10(sum(pow(10, level / 10)) / 3600) AS leq,
       max(level) AS lmax, quantile_cont(level, 0.9) AS l10, median(level) AS l50, quantile_cont(level, 0.1) AS l90
FROM heard
GROUP BY ALL
