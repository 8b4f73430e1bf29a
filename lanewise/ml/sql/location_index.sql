SELECT location_id, (row_number() OVER (ORDER BY count(*) DESC, location_id) - 1)::INTEGER AS location_id_index,
       count(*) AS row_count
FROM labelled_readings
WHERE location_id IS NOT NULL
GROUP BY location_id
UNION ALL
SELECT NULL, count(DISTINCT location_id)::INTEGER, count(*) - count(location_id) FROM labelled_readings
