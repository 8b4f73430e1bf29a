SELECT * EXCLUDE (status), count(*) OVER (PARTITION BY vehicle_id) AS message_count
FROM {{stream_archive_messages}}
WHERE vehicle_id IS NOT NULL AND timestep_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY timestep_time DESC, msg_offset DESC) = 1
