SELECT start_time, end_time, pollution_rank AS rank, location_id, pollution
FROM {{stream_monitor_job}}
WHERE pollution_rank IS NOT NULL
