WITH standing AS (
    SELECT *, timestep_time - row_number() OVER (PARTITION BY vehicle_id ORDER BY timestep_time) AS run
    FROM {{identified_observations}}
    WHERE vehicle_speed < 0.1
)
SELECT vehicle_id, min(timestep_time)::BIGINT AS first_time, max(timestep_time)::BIGINT AS last_time,
       count(*) AS seconds, first(vehicle_lane ORDER BY timestep_time) AS vehicle_lane,
       first(vehicle_pos ORDER BY timestep_time) AS vehicle_pos, sum(vehicle_co2) AS idle_co2
FROM standing
GROUP BY vehicle_id, run
