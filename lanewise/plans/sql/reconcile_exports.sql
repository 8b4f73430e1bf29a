WITH m AS (SELECT vehicle_id, timestep_time, count(*) AS m_rows FROM motion_export GROUP BY ALL),
     e AS (SELECT vehicle_id, timestep_time, count(*) AS e_rows FROM emission_export GROUP BY ALL)
SELECT vehicle_id, count(m_rows + e_rows) AS matched,
       count(*) FILTER (e_rows IS NULL) AS motion_only, count(*) FILTER (m_rows IS NULL) AS emission_only,
       min(timestep_time) FILTER (m_rows + e_rows IS NULL) AS first_unmatched,
       sum(coalesce(m_rows - 1, 0) + coalesce(e_rows - 1, 0))::BIGINT AS repeated_rows
FROM m FULL JOIN e USING (vehicle_id, timestep_time)
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
