SELECT * EXCLUDE (status)
FROM {{stream_archive_messages}}
WHERE vehicle_id IS NOT NULL AND timestep_time IS NOT NULL
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY vehicle_id, timestep_time)
