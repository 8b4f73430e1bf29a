WITH ranked AS (
    SELECT 'visits_data' AS table_name, * FROM {{stream_top_visited}}
    UNION ALL BY NAME
    SELECT 'pollution_data' AS table_name, * FROM {{stream_top_polluted}}
), stored AS (
    SELECT 'avg_data' AS table_name, partition_key, location_id AS lane, avg_speed, avg_waiting, count
    FROM {{stream_speed_waiting_averages}}
    UNION ALL BY NAME
    SELECT table_name, location_id, count, pollution,
           md5(json_object('start_time', strftime(start_time, '%Y-%m-%dT%H:%M:%S.000Z'),
                           'rank', rank))::UUID::VARCHAR AS partition_key
    FROM ranked
    UNION ALL BY NAME
    SELECT 'visits_spark' AS table_name, * FROM {{stream_top_visits_job}}
)
SELECT table_name, partition_key, lane, location_id, avg_speed, avg_waiting, count, pollution, visited_count,
       start_time, end_time
FROM stored
