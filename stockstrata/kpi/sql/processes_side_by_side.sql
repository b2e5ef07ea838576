-- Demand, purchasing, month-end stock and defects by product and month.
SELECT
    if(product_key IS NULL, NULL, f.matnr) AS matnr,
    as_key_month(date_key) AS period_date,
    coalesce(sum(actual_quantity), 0) AS actual_quantity,
    coalesce(sum(forecast_consensus), 0) AS forecast_consensus,
    coalesce(sum(order_quantity), 0) AS order_quantity,
    coalesce(sum(open_quantity), 0) AS open_quantity,
    coalesce(sum(total_stock_qty), 0) AS total_stock_qty,
    coalesce(sum(inspection_lot_qty), 0) AS inspection_lot_qty,
    coalesce(sum(defective_qty), 0) AS defective_qty
FROM (
    SELECT * FROM fact_demand_actual
    UNION ALL BY NAME SELECT * FROM fact_demand_forecast
    UNION ALL BY NAME SELECT * FROM fact_purchase_order
    UNION ALL BY NAME SELECT * FROM fact_inventory_month_end_stock
    UNION ALL BY NAME SELECT * FROM fact_batch_release_extern
) f
WHERE date_key BETWEEN 20150101 AND 20351231
GROUP BY 1, 2
