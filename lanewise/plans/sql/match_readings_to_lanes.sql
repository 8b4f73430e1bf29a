WITH located AS (
    SELECT vehicle_id, timestep_time,
           CASE WHEN regexp_full_match(COLUMNS('^vehicle_[xy]$'), {{decimal_numeral}})
                     AND isfinite(TRY_CAST(COLUMNS('^vehicle_[xy]$') AS DOUBLE))
                THEN CAST(COLUMNS('^vehicle_[xy]$') AS DOUBLE) END
    FROM readings
), distances AS (
    SELECT r.vehicle_x, r.vehicle_y, o.vehicle_lane,
           round(sqrt(((r.vehicle_x - o.vehicle_x) * 81000) ^ 2 + ((r.vehicle_y - o.vehicle_y) * 111000) ^ 2), 3) AS metres
    FROM (SELECT DISTINCT vehicle_x, vehicle_y FROM located) r
    JOIN observations o
      ON o.vehicle_x BETWEEN r.vehicle_x - 0.0002 AND r.vehicle_x + 0.0002
     AND o.vehicle_y BETWEEN r.vehicle_y - 0.0002 AND r.vehicle_y + 0.0002
    WHERE o.vehicle_lane IS NOT NULL
), nearest AS (
    SELECT * FROM distances
    WHERE metres <= 15
    QUALIFY row_number() OVER (PARTITION BY vehicle_x, vehicle_y ORDER BY metres, vehicle_lane) = 1
)
SELECT * FROM located LEFT JOIN nearest USING (vehicle_x, vehicle_y)
