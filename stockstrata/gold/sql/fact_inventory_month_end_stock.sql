-- Month-end stock at the moving average price of its plant and period.
SELECT
    tabname, matnr, plant_code, storage_location_code, batch_code, lfgja, lfmon,
    as_date_key(month_end) AS date_key,
    product_key, location_key, storage_key,
    if(tabname = 'MARDH', -1, batch_key) AS batch_key,
    unrestricted_qty, quality_qty, blocked_qty, total_stock_qty,
    round(total_stock_qty * coalesce(verpr, 0), 7) AS total_stock_value
FROM stock_positions
LEFT JOIN (SELECT *, bwkey AS plant_code FROM current_price_history)
    USING (matnr, plant_code, lfgja, lfmon)
LEFT JOIN dim_product USING (matnr)
LEFT JOIN dim_location USING (plant_code)
LEFT JOIN (SELECT * EXCLUDE location_key FROM dim_storage) USING (plant_code, storage_location_code)
LEFT JOIN dim_batch USING (matnr, batch_code)
WHERE tabname IN ('MARDH', 'MCHBH')
