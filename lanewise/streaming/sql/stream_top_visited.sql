SELECT start_time, end_time, visit_rank AS rank, location_id, count
FROM {{stream_monitor_job}}
WHERE visit_rank IS NOT NULL
