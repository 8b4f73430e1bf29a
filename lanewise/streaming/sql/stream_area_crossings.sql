WITH sides AS (
    SELECT vehicle_id, timestep_time, msg_offset,
           vehicle_x > 21.905 AND vehicle_x < 21.915 AND vehicle_y > 43.315 AND vehicle_y < 43.325 AS inside
    FROM {{decoded_messages}}
    WHERE vehicle_id IS NOT NULL AND timestep_time + vehicle_x + vehicle_y IS NOT NULL
    QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY vehicle_id, timestep_time)
), changes AS (
    SELECT * FROM sides
    QUALIFY inside <> lag(inside, 1, false) OVER (PARTITION BY vehicle_id ORDER BY timestep_time)
)
SELECT vehicle_id, timestep_time, if(inside, 'enter', 'exit') AS crossing, msg_offset,
       if(inside, NULL, timestep_time - lag(timestep_time) OVER (PARTITION BY vehicle_id ORDER BY timestep_time))
           AS seconds_inside
FROM changes
