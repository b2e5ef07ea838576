-- Order quantities and value by supplier, plant and currency.
SELECT
    if(supplier_key IS NULL, NULL, f.supplier_id) AS supplier_id,
    if(location_key IS NULL, NULL, f.plant_code) AS plant_code,
    if(currency_key IS NULL, NULL, f.currency_code) AS currency_code,
    count(*) AS item_count,
    count(*) FILTER (f.open_quantity > 0) AS open_items,
    sum(order_quantity) AS order_quantity,
    sum(delivered_quantity) AS delivered_quantity,
    sum(open_quantity) AS open_quantity,
    sum(net_order_value) AS net_order_value
FROM fact_purchase_order f
GROUP BY 1, 2, 3
