WITH ends AS (
    SELECT vehicle_id, min(sent_at)::TIMESTAMP AS sent_at FROM trip_ends GROUP BY vehicle_id
), signs AS (
    SELECT vehicle_id, m.sent_at, first(location_id ORDER BY msg_offset DESC) AS location_id, false AS is_end
    FROM {{decoded_messages}} m LEFT JOIN ends e USING (vehicle_id)
    WHERE vehicle_id IS NOT NULL AND (e.sent_at IS NULL OR m.sent_at < e.sent_at)
    GROUP BY vehicle_id, m.sent_at
    UNION ALL
    SELECT vehicle_id, sent_at, NULL, true FROM ends
), followed AS (
    SELECT *, lead(sent_at) OVER (PARTITION BY vehicle_id ORDER BY sent_at) AS back_at FROM signs
), clock AS (
    SELECT max(sent_at)::TIMESTAMP FROM (SELECT sent_at FROM messages UNION ALL SELECT sent_at FROM trip_ends)
)
SELECT vehicle_id, sent_at AS last_seen, location_id, back_at,
       CASE WHEN back_at IS NULL THEN 'silent' ELSE 'withdrawn' END AS status
FROM followed
WHERE NOT is_end AND coalesce(back_at, (SELECT * FROM clock)) > sent_at + INTERVAL 5 SECONDS
