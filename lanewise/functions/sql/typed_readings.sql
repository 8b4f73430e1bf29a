-- The readings with their numeric columns read strictly from text.
SELECT vehicle_id, location_id,
       CASE WHEN regexp_full_match(COLUMNS(* EXCLUDE (vehicle_id, location_id)), {{decimal_numeral}})
                 AND isfinite(TRY_CAST(COLUMNS(* EXCLUDE (vehicle_id, location_id)) AS DOUBLE))
            THEN CAST(COLUMNS(* EXCLUDE (vehicle_id, location_id)) AS DOUBLE) END
FROM readings
