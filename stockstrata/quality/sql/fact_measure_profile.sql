-- The negative rows, null rows and total of every measure of every fact.
WITH measures AS (
    SELECT
        'fact_inventory' AS table_name,
        coalesce(list(COLUMNS('qty|quantity|value|revenue|forecast')::DECIMAL(38,8)), [])
    FROM fact_inventory
    UNION ALL BY NAME
    SELECT
        'fact_inventory_month_end_stock' AS table_name,
        coalesce(list(COLUMNS('qty|quantity|value|revenue|forecast')::DECIMAL(38,8)), [])
    FROM fact_inventory_month_end_stock
    UNION ALL BY NAME
    SELECT
        'fact_purchase_order' AS table_name,
        coalesce(list(COLUMNS('qty|quantity|value|revenue|forecast')::DECIMAL(38,8)), [])
    FROM fact_purchase_order
    UNION ALL BY NAME
    SELECT
        'fact_demand_actual' AS table_name,
        coalesce(list(COLUMNS('qty|quantity|value|revenue|forecast')::DECIMAL(38,8)), [])
    FROM fact_demand_actual
    UNION ALL BY NAME
    SELECT
        'fact_demand_forecast' AS table_name,
        coalesce(list(COLUMNS('qty|quantity|value|revenue|forecast')::DECIMAL(38,8)), [])
    FROM fact_demand_forecast
    UNION ALL BY NAME
    SELECT
        'fact_demand_forecast_snapshot' AS table_name,
        coalesce(list(COLUMNS('qty|quantity|value|revenue|forecast')::DECIMAL(38,8)), [])
    FROM fact_demand_forecast_snapshot
    UNION ALL BY NAME
    SELECT
        'fact_batch_release_extern' AS table_name,
        coalesce(list(COLUMNS('qty|quantity|value|revenue|forecast')::DECIMAL(38,8)), [])
    FROM fact_batch_release_extern
    UNION ALL BY NAME
    SELECT
        'fact_batch_release_internal' AS table_name,
        coalesce(list(COLUMNS('qty|quantity|value|revenue|forecast')::DECIMAL(38,8)), [])
    FROM fact_batch_release_internal
)
SELECT
    table_name,
    measure,
    len(list_filter(figures, lambda figure: figure < 0)) AS negative_rows,
    len(figures) - list_count(figures) AS null_rows,
    coalesce(list_sum(figures), 0) AS total
FROM measures UNPIVOT (figures FOR measure IN (COLUMNS(* EXCLUDE table_name)))
