WITH numbered AS {{location_index}},
parsed AS (
    SELECT vehicle_id, timestep_time, location_id,
           [CASE WHEN regexp_full_match(cell, {{decimal_numeral}}) AND isfinite(TRY_CAST(cell AS DOUBLE))
                 THEN CAST(cell AS DOUBLE) END
            FOR cell IN [timestep_time, vehicle_speed, vehicle_x, vehicle_y, vehicle_co, vehicle_co2,
                         vehicle_hc, vehicle_pmx, vehicle_noise, vehicle_waiting]] AS numbers
    FROM readings
)
SELECT vehicle_id, timestep_time, location_id,
       list_append([coalesce(n, 'NaN'::DOUBLE) FOR n IN numbers],
                   coalesce(location_id_index, (SELECT max(location_id_index) FROM numbered))) AS features,
       list_count(numbers) = 10 AS complete
FROM parsed LEFT JOIN numbered USING (location_id)
