SELECT start_time, end_time, count(*) AS message_count, count(*) FILTER (status = 'unreadable') AS unreadable,
       count(*) FILTER (status = 'incomplete') AS incomplete, count(*) FILTER (status = 'ok') AS complete,
       sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM {{decoded_messages}}
GROUP BY ALL
