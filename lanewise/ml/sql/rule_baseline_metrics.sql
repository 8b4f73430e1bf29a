WITH judged AS (
    SELECT location_id, pollution_index >= 1 AS actual,
           vehicle_co2 + vehicle_co + vehicle_hc + vehicle_pmx + vehicle_noise >= 2700 AS predicted
    FROM labelled_readings
    WHERE pollution_index IN (0, 1, 2) AND predicted IS NOT NULL
)
SELECT if(grouping(location_id) = 1, 'all', 'location') AS scope, location_id,
       count(*) FILTER (NOT actual AND NOT predicted) AS tn, count(*) FILTER (NOT actual AND predicted) AS fp,
       count(*) FILTER (actual AND NOT predicted) AS fn, count(*) FILTER (actual AND predicted) AS tp,
       (tn + tp) / nullif(count(*), 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall
FROM judged
GROUP BY ROLLUP (location_id)
