-- The order items with their schedule, and deliveries net of reversals and returns.
SELECT
    ebeln, ebelp, matnr, supplier_id, plant_code, storage_location_code, currency_code, uom_code,
    date_key, next_schedule_date,
    product_key, supplier_key, location_key, storage_key, currency_key, uom_key,
    order_quantity,
    coalesce(received, 0) AS delivered_quantity,
    order_quantity - coalesce(received, 0) AS open_quantity,
    net_order_value,
    scheduled_qty
FROM fact_purchase_order
LEFT JOIN (
    SELECT ebeln, ebelp, sum(menge) AS scheduled_qty, max(eindt) AS next_schedule_date
    FROM current_schedule_lines
    GROUP BY ebeln, ebelp
) USING (ebeln, ebelp)
LEFT JOIN (
    SELECT ebeln, ebelp, sum(if(shkzg = 'H', -menge, menge)) AS received
    FROM current_movements
    GROUP BY ebeln, ebelp
) USING (ebeln, ebelp)
