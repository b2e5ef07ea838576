-- What each integrity check of the gold layer finds.
SELECT
    'null_keys' AS check_name,
    'fact_demand_actual' AS table_name,
    count(*)::DECIMAL(38,4) AS check_value
FROM fact_demand_actual WHERE product_key IS NULL OR customer_key IS NULL
UNION ALL
SELECT 'null_keys', 'fact_purchase_order', count(*)
FROM fact_purchase_order WHERE product_key IS NULL OR supplier_key IS NULL OR location_key IS NULL
UNION ALL
SELECT 'null_keys', 'fact_batch_release_extern', count(*)
FROM fact_batch_release_extern
WHERE product_key IS NULL OR location_key IS NULL OR batch_key IS NULL
UNION ALL
SELECT 'duplicate_grain', 'fact_demand_actual', count(*)
FROM (
    SELECT 1 FROM fact_demand_actual
    GROUP BY date_key, product_key, customer_key HAVING count(*) > 1
)
UNION ALL
SELECT 'duplicate_grain', 'fact_batch_release_extern', count(*)
FROM (
    SELECT 1 FROM fact_batch_release_extern
    GROUP BY date_key, product_key, location_key, batch_key HAVING count(*) > 1
)
UNION ALL
SELECT 'negative_measure', 'fact_demand_actual', count(*)
FROM fact_demand_actual WHERE actual_quantity < 0
UNION ALL
SELECT 'negative_measure', 'fact_inventory', count(*) FROM fact_inventory WHERE total_stock_qty < 0
UNION ALL
SELECT 'orphan_dates', 'fact_demand_actual', count(*)
FROM fact_demand_actual ANTI JOIN dim_date USING (date_key)
UNION ALL
SELECT 'total_qty', 'fact_demand_actual', coalesce(sum(actual_quantity), 0) FROM fact_demand_actual
UNION ALL
SELECT 'total_revenue', 'fact_demand_actual', coalesce(sum(actual_revenue), 0)
FROM fact_demand_actual
