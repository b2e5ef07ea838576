-- The rows of the eight facts in one table.
SELECT 'fact_inventory' AS table_name, * FROM fact_inventory
UNION ALL BY NAME
SELECT 'fact_purchase_order' AS table_name, * FROM fact_purchase_order
UNION ALL BY NAME
SELECT 'fact_demand_actual' AS table_name, * FROM fact_demand_actual
UNION ALL BY NAME
SELECT 'fact_demand_forecast' AS table_name, * FROM fact_demand_forecast
UNION ALL BY NAME
SELECT 'fact_batch_release_extern' AS table_name, * FROM fact_batch_release_extern
UNION ALL BY NAME
SELECT 'fact_batch_release_internal' AS table_name, * FROM fact_batch_release_internal
UNION ALL BY NAME
SELECT
    'fact_inventory_month_end_stock' AS table_name,
    * RENAME (total_stock_value AS month_end_value)
FROM fact_inventory_month_end_stock
UNION ALL BY NAME
SELECT 'fact_demand_forecast_snapshot' AS table_name, * FROM fact_demand_forecast_snapshot
