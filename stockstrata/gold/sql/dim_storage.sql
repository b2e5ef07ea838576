-- The storage locations that have present stock outside batches.
SELECT
    row_number() OVER (ORDER BY werks, lgort) AS storage_key,
    location_key,
    werks AS plant_code,
    lgort AS storage_location_code
FROM (SELECT DISTINCT werks, lgort FROM current_loose_stock)
LEFT JOIN dim_location ON dim_location.plant_code = werks
WHERE werks IS NOT NULL AND lgort IS NOT NULL AND (werks <> 'UNKNOWN' OR lgort <> 'UNKNOWN')
UNION ALL
SELECT -1, -1, 'UNKNOWN', 'UNKNOWN'
