-- All inspection lots.
SELECT
    prueflos, matnr, plant_code, batch_code,
    as_date_key(ersteldat) AS date_key,
    product_key, location_key, batch_key,
    coalesce(losmenge, 0) AS inspection_lot_qty,
    coalesce(lmengeist, 0) AS inspected_qty,
    inspection_lot_qty::DECIMAL(19,4) - inspected_qty AS defective_qty
FROM (SELECT *, werk AS plant_code, charg AS batch_code FROM current_lots)
LEFT JOIN dim_product USING (matnr)
LEFT JOIN dim_location USING (plant_code)
LEFT JOIN dim_batch USING (matnr, batch_code)
