WITH names AS (
    SELECT unnest(['timestep_time', 'vehicle_speed', 'vehicle_x', 'vehicle_y', 'vehicle_co', 'vehicle_co2',
                   'vehicle_hc', 'vehicle_pmx', 'vehicle_noise', 'vehicle_waiting']) AS feature
), sides AS (
    SELECT false AS live, * EXCLUDE (vehicle_id, location_id, pollution_index) FROM labelled_readings
    UNION ALL BY NAME
    SELECT true AS live, * EXCLUDE (msg_offset, sent_at, status, vehicle_id, location_id)
    FROM {{stream_archive_messages}}
), cells AS (
    SELECT * FROM sides UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (live))))
), deciles AS (
    SELECT feature, list_select(sorted, [(k * n + 9) // 10 FOR k IN range(1, 10)]) AS cuts
    FROM (SELECT feature, count(*) AS n, list(value ORDER BY value) AS sorted FROM cells WHERE NOT live GROUP BY ALL)
), binned AS (
    SELECT feature, live, coalesce(len([c FOR c IN cuts IF c < value]), 0) AS bin
    FROM cells LEFT JOIN deciles USING (feature)
), shares AS (
    SELECT feature, count(*) FILTER (NOT live) AS t, count(*) FILTER (live) AS l,
           (t + 0.5) / (sum(t) OVER (PARTITION BY feature) + 5) AS expected,
           (l + 0.5) / (sum(l) OVER (PARTITION BY feature) + 5) AS seen
    FROM (SELECT feature, unnest(range(10)) AS bin FROM names) LEFT JOIN binned USING (feature, bin)
    GROUP BY feature, bin
)
SELECT feature, sum(t)::BIGINT AS train_count, sum(l)::BIGINT AS live_count,
       CASE WHEN train_count > 0 AND live_count > 0 THEN sum((seen - expected) * ln(seen / expected)) END AS psi
FROM shares
GROUP BY feature
