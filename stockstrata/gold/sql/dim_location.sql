-- The plants in which a material is set up.
SELECT row_number() OVER (ORDER BY werks) AS location_key, werks AS plant_code
FROM (SELECT DISTINCT werks FROM current_plant_settings WHERE werks <> 'UNKNOWN')
UNION ALL
SELECT -1, 'UNKNOWN'
