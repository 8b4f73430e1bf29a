WITH used AS (
    SELECT row_number() OVER () AS id, COLUMNS(* EXCLUDE (vehicle_id, location_id))::DOUBLE
    FROM (SELECT * FROM labelled_readings WHERE pollution_index IN (0, 1, 2) UNION ALL BY NAME
          SELECT NULL AS vehicle_id)
), cells AS MATERIALIZED (
    SELECT * FROM used UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_count,
       CASE WHEN count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.id = b.id AND a.name < b.name
GROUP BY ALL
