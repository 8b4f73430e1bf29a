WITH messages AS (
    SELECT 0 AS msg_offset,
           TIMESTAMP '2025-03-10 09:00:05' + to_seconds(
               CASE WHEN timestep_time BETWEEN 0 AND 1e9 THEN floor(timestep_time) ELSE 0 END) AS sent_at,
           json_object('location_id', location_id, 'vehicle_speed', vehicle_speed, 'vehicle_waiting', vehicle_waiting,
                       'vehicle_CO2', vehicle_co2, 'vehicle_CO', vehicle_co, 'vehicle_HC', vehicle_hc,
                       'vehicle_PMx', vehicle_pmx, 'vehicle_noise', vehicle_noise)::VARCHAR AS payload
    FROM {{typed_readings}}
)
SELECT * FROM {{stream_monitor_job}}
