-- Present stock at the standard cost of its plant.
SELECT
    tabname, matnr, plant_code, storage_location_code, batch_code,
    20251231 AS date_key,
    product_key, location_key, storage_key,
    if(tabname = 'MARD', -1, batch_key) AS batch_key,
    unrestricted_qty, quality_qty, blocked_qty, available_stock_qty, total_stock_qty,
    round(total_stock_qty * coalesce(effective_unit_cost, 0), 6) AS total_stock_value
FROM stock_positions
LEFT JOIN (SELECT *, bwkey AS plant_code FROM current_prices) USING (matnr, plant_code)
LEFT JOIN dim_product USING (matnr)
LEFT JOIN dim_location USING (plant_code)
LEFT JOIN (SELECT * EXCLUDE location_key FROM dim_storage) USING (plant_code, storage_location_code)
LEFT JOIN dim_batch USING (matnr, batch_code)
WHERE tabname IN ('MARD', 'MCHB')
