WITH texts AS (
    SELECT vehicle_id, vehicle_lane, vehicle_type, vehicle_eclass, vehicle_route FROM observations
), numbers AS (
    SELECT * EXCLUDE (vehicle_id, vehicle_lane, vehicle_type, vehicle_eclass, vehicle_route) FROM observations
), figures AS (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), min(COLUMNS(*)), max(COLUMNS(*))]::DOUBLE[]
    FROM numbers
    UNION ALL BY NAME
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            min(length(COLUMNS(*))), max(length(COLUMNS(*)))]::DOUBLE[]
    FROM texts
)
SELECT column_name, f[1]::BIGINT AS row_count, (f[1] - f[2])::BIGINT AS null_count,
       f[3]::BIGINT AS distinct_count, f[4] AS min_value, f[5] AS max_value
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME column_name VALUE f)
