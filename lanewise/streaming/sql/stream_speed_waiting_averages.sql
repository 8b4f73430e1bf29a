SELECT md5(json_object('start_time', strftime(start_time, '%Y-%m-%dT%H:%M:%S.000Z'),
                       'location_id', location_id))::UUID::VARCHAR AS partition_key,
       start_time, end_time, location_id, avg_speed, avg_waiting, count
FROM {{stream_monitor_job}}
