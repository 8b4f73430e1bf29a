WITH used AS (
    SELECT *, TRY_CAST(regexp_extract(vehicle_lane, '_([0-9]+)$', 1) AS INTEGER) AS lane_no
    FROM {{identified_observations}}
    WHERE road IS NOT NULL
)
SELECT b.road, count(*) FILTER (b.lane_no > a.lane_no) AS to_left, count(*) FILTER (b.lane_no < a.lane_no) AS to_right,
       count(*) FILTER (b.lane_no <> a.lane_no
                        AND (a.vehicle_signals | b.vehicle_signals) & if(b.lane_no > a.lane_no, 2, 1) = 0)
           AS unsignalled,
       coalesce(sum(b.vehicle_speed), 0) / 1000 AS km, (to_left + to_right) / nullif(km, 0) AS changes_per_km
FROM used b
LEFT JOIN used a ON a.vehicle_id = b.vehicle_id AND a.timestep_time = b.timestep_time - 1 AND a.road = b.road
GROUP BY b.road
HAVING to_left + to_right > 0
