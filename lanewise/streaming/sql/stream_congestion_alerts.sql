WITH congested AS (
    SELECT location_id, start_time, end_time, count(*) AS n, count(*) FILTER (vehicle_speed < 10) AS slow,
           epoch(start_time) - 10 * row_number() OVER (PARTITION BY location_id ORDER BY start_time) AS run
    FROM {{decoded_messages}}
    WHERE location_id IS NOT NULL AND vehicle_speed IS NOT NULL
    GROUP BY location_id, start_time, end_time
    HAVING n >= 5 AND 4 * slow >= n
)
SELECT location_id, min(start_time) AS start_time, max(end_time) AS end_time, count(*)::INTEGER AS window_count,
       sum(n)::BIGINT AS message_count, sum(slow)::BIGINT AS slow_count
FROM congested
GROUP BY location_id, run
HAVING count(*) >= 3
