-- The products. Here and in the other dimensions, any unique positive keys would do.
SELECT
    row_number() OVER (ORDER BY matnr) AS product_key,
    matnr,
    mtart,
    matkl,
    meins,
    ersda,
    DATE '2025-12-31' AS effective_from_date,
    NULL::DATE AS effective_to_date,
    true AS is_current_flag
FROM current_materials
UNION ALL
SELECT -1, 'UNKNOWN', NULL, NULL, NULL, NULL, NULL, NULL, true
