WITH stored_rows AS (
    SELECT DISTINCT * FROM observations WHERE vehicle_id IS NOT NULL
), winners AS (
    SELECT * EXCLUDE (file_id, line_no, arrived_at, status), file_id AS source_file_id
    FROM {{validated_lines}}
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestep_time
                               ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS action FROM stored_rows ANTI JOIN winners USING (vehicle_id, timestep_time)
UNION ALL BY NAME
SELECT *, 'updated' AS action FROM winners SEMI JOIN stored_rows USING (vehicle_id, timestep_time)
UNION ALL BY NAME
SELECT *, 'inserted' AS action FROM winners ANTI JOIN stored_rows USING (vehicle_id, timestep_time)
