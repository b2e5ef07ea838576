-- The order items with their header, deliveries and value.
SELECT
    ebeln, ebelp, matnr, supplier_id, plant_code, storage_location_code, currency_code, uom_code,
    date_key, product_key, supplier_key, location_key, storage_key, currency_key, uom_key,
    coalesce(menge, 0) AS order_quantity,
    coalesce(delivered_qty, 0) AS delivered_quantity,
    order_quantity - delivered_quantity AS open_quantity,
    order_quantity::DECIMAL(19,4) * coalesce(netpr, 0) AS net_order_value
FROM (
    SELECT
        *,
        as_code(werks) AS plant_code,
        as_code(lgort) AS storage_location_code,
        as_code(meins) AS uom_code
    FROM current_order_items
)
LEFT JOIN (
    SELECT ebeln, lifnr AS supplier_id, waers AS currency_code, as_date_key(aedat) AS date_key
    FROM current_order_headers
) USING (ebeln)
LEFT JOIN delivered_by_item USING (ebeln, ebelp)
LEFT JOIN dim_product USING (matnr)
LEFT JOIN dim_supplier USING (supplier_id)
LEFT JOIN dim_location USING (plant_code)
LEFT JOIN (SELECT * EXCLUDE location_key FROM dim_storage) USING (plant_code, storage_location_code)
LEFT JOIN dim_currency USING (currency_code)
LEFT JOIN dim_uom USING (uom_code)
