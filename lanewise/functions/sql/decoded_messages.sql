-- Every message with its ten-second window, its status and its twelve typed fields.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM messages
), texts AS (
    SELECT msg_offset, sent_at, payload, body IS NOT NULL AS readable,
           body ->> 'vehicle_id' AS vehicle_id, body ->> 'location_id' AS location_id,
           body ->> 'timestep_time' AS text_timestep_time, body ->> 'vehicle_speed' AS text_vehicle_speed,
           body ->> 'vehicle_x' AS text_vehicle_x, body ->> 'vehicle_y' AS text_vehicle_y,
           body ->> 'vehicle_CO' AS text_vehicle_co, body ->> 'vehicle_CO2' AS text_vehicle_co2,
           body ->> 'vehicle_HC' AS text_vehicle_hc, body ->> 'vehicle_PMx' AS text_vehicle_pmx,
           body ->> 'vehicle_noise' AS text_vehicle_noise, body ->> 'vehicle_waiting' AS text_vehicle_waiting
    FROM objects
), typed AS (
    SELECT msg_offset, CAST(sent_at AS TIMESTAMP) AS sent_at, payload, readable, vehicle_id, location_id,
           CASE WHEN regexp_full_match(COLUMNS('^text_(.*)'), {{decimal_numeral}})
                     AND isfinite(TRY_CAST(COLUMNS('^text_(.*)') AS DOUBLE))
                THEN CAST(COLUMNS('^text_(.*)') AS DOUBLE) END AS '\1'
    FROM texts
)
SELECT *,
       time_bucket(INTERVAL 10 SECONDS, sent_at) AS start_time,
       start_time + INTERVAL 10 SECONDS AS end_time,
       coalesce(vehicle_co2, 0) + coalesce(vehicle_co, 0) + coalesce(vehicle_hc, 0)
           + coalesce(vehicle_pmx, 0) + coalesce(vehicle_noise, 0) AS known_pollution,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN vehicle_id IS NULL OR location_id IS NULL
                 OR list_count([timestep_time, vehicle_speed, vehicle_x, vehicle_y, vehicle_co, vehicle_co2,
                                vehicle_hc, vehicle_pmx, vehicle_noise, vehicle_waiting]) < 10
            THEN 'incomplete'
            ELSE 'ok' END AS status
FROM typed
