-- The rows, unmatched rows and totals of each date of each fact.
SELECT
    table_name,
    date_key,
    count(*) AS row_count,
    count(*) FILTER (
        product_key + CASE
            WHEN table_name LIKE 'fact_demand%' THEN customer_key
            WHEN table_name LIKE 'fact_batch%' THEN location_key + batch_key
            WHEN table_name LIKE 'fact_inventory%' THEN location_key + storage_key + batch_key
            ELSE supplier_key + location_key + storage_key + currency_key + uom_key
        END IS NULL
    ) AS unmatched_rows,
    sum(coalesce(
        total_stock_qty, order_quantity, actual_quantity, forecast_consensus, inspection_lot_qty, 0
    )) AS quantity_total,
    coalesce(
        sum(total_stock_value)::DECIMAL(38,7),
        sum(month_end_value)::DECIMAL(38,7),
        sum(coalesce(open_quantity, actual_revenue, forecast_budget, defective_qty))::DECIMAL(38,7)
    ) AS second_total
FROM all_fact_rows
GROUP BY table_name, date_key
