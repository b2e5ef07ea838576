-- The units of the current materials and order items.
SELECT row_number() OVER (ORDER BY uom_code) AS uom_key, uom_code
FROM (
    SELECT as_code(meins) AS uom_code FROM current_materials
    UNION
    SELECT as_code(meins) FROM current_order_items
)
WHERE uom_code <> 'UNKNOWN'
UNION ALL
SELECT -1, 'UNKNOWN'
