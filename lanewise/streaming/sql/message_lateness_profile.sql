WITH clocked AS (
    SELECT end_time,
           max(sent_at) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM {{decoded_messages}}
)
SELECT wait_seconds, count(end_time) AS lost_messages, count(DISTINCT end_time) AS affected_windows,
       lost_messages / (SELECT nullif(count(*), 0) FROM messages) AS lost_share
FROM (VALUES (0), (10), (30), (60), (120), (300)) waits(wait_seconds)
LEFT JOIN clocked ON clock >= end_time + to_seconds(wait_seconds)
GROUP BY wait_seconds
