SELECT location_id, count(*) AS visited_count, start_time, end_time
FROM {{decoded_messages}}
GROUP BY ALL
ORDER BY visited_count DESC, start_time, location_id NULLS FIRST
LIMIT 3
