-- Every delivered line that is neither empty nor a header, with its status and, if it is ok, its columns.
WITH cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM observation_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'timestep_time,')
), unquoted AS (
    SELECT *, [nullif(if(starts_with(r, '"'), replace(r[2:-2], '""', '"'), r), '') FOR r IN raw] AS texts
    FROM cut
), judged AS (
    SELECT file_id, line_no, arrived_at,
           CASE WHEN len(raw) <> 27 OR array_to_string(raw, ',') <> line_text THEN 'field_count'
                WHEN list_bool_or([
                         NOT (regexp_full_match(texts[i], {{decimal_numeral}})
                              AND coalesce(isfinite(TRY_CAST(texts[i] AS DOUBLE)), false))
                         FOR i IN range(1, 28) IF i NOT IN (5, 6, 13, 21, 25) AND texts[i] IS NOT NULL])
                     OR NOT regexp_full_match(texts[10], ' *[+-]?[0-9]+ *')
                     OR (texts[10] IS NOT NULL AND TRY_CAST(texts[10] AS INTEGER) IS NULL) THEN 'bad_number'
                WHEN texts[1] IS NULL OR texts[5] IS NULL THEN 'no_key'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN texts END AS f
    FROM unquoted
)
SELECT file_id, line_no, arrived_at, status,
       f[1]::DOUBLE AS timestep_time, f[2]::DOUBLE AS vehicle_acceleration, f[3]::DOUBLE AS vehicle_angle,
       f[4]::DOUBLE AS vehicle_distance, f[5] AS vehicle_id, f[6] AS vehicle_lane,
       f[7]::DOUBLE AS vehicle_odometer, f[8]::DOUBLE AS vehicle_pos, f[9]::DOUBLE AS vehicle_poslat,
       f[10]::INTEGER AS vehicle_signals, f[11]::DOUBLE AS vehicle_slope, f[12]::DOUBLE AS vehicle_speed,
       f[13] AS vehicle_type, f[14]::DOUBLE AS vehicle_x, f[15]::DOUBLE AS vehicle_y,
       f[16]::DOUBLE AS vehicle_co, f[17]::DOUBLE AS vehicle_co2, f[18]::DOUBLE AS vehicle_hc,
       f[19]::DOUBLE AS vehicle_nox, f[20]::DOUBLE AS vehicle_pmx, f[21] AS vehicle_eclass,
       f[22]::DOUBLE AS vehicle_electricity, f[23]::DOUBLE AS vehicle_fuel, f[24]::DOUBLE AS vehicle_noise,
       f[25] AS vehicle_route, f[26]::DOUBLE AS vehicle_waiting, f[27]::DOUBLE AS sim_hour
FROM judged
