WITH scored AS (
    SELECT vehicle_id, vehicle_speed,
           CAST(floor((vehicle_x - 21.87e0) / 0.025e0) AS BIGINT) || '_'
               || CAST(floor((vehicle_y - 43.28e0) / 0.02e0) AS BIGINT) AS location_id,
           vehicle_co2 + vehicle_co + vehicle_hc + vehicle_pmx + vehicle_noise AS score
    FROM {{combine_exports}}
)
SELECT location_id, (score >= 2700)::INTEGER + (score >= 5000)::INTEGER AS pollution_index,
       count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicles, avg(vehicle_speed) * 3.6 AS avg_speed,
       count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS class_share
FROM scored
WHERE location_id IS NOT NULL AND score IS NOT NULL
GROUP BY location_id, pollution_index
