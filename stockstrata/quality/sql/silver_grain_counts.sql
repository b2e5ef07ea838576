-- The rows and grains of every silver table.
WITH grains (table_name, copies, has_null) AS (
    SELECT 'demand_forecast_snapshot', count(*),
        material || market || target_date || snapshot_date IS NULL
    FROM typed_snapshots GROUP BY material, market, target_date, snapshot_date
    UNION ALL
    SELECT 'demand_forecast', count(*), material || market || period_date IS NULL
    FROM plan_figures GROUP BY material, market, period_date
    UNION ALL
    SELECT 'demand_actual', count(*), material || market || period_date IS NULL
    FROM current_sales GROUP BY material, market, period_date
    UNION ALL
    SELECT 'ekpo', count(*), ebeln || ebelp IS NULL
    FROM current_order_items GROUP BY ebeln, ebelp
    UNION ALL
    SELECT 'ekbe_agg', count(*), ebeln || ebelp IS NULL
    FROM delivered_by_item GROUP BY ebeln, ebelp
    UNION ALL
    SELECT 'eket_agg', count(*), ebeln || ebelp IS NULL
    FROM schedule_by_item GROUP BY ebeln, ebelp
    UNION ALL
    SELECT 'ekko', count(*), ebeln IS NULL
    FROM current_order_headers GROUP BY ebeln
    UNION ALL
    SELECT 'qals', count(*), prueflos IS NULL
    FROM current_lots GROUP BY prueflos
    UNION ALL
    SELECT 'qave_agg', count(*), prueflos IS NULL
    FROM decisions_by_lot GROUP BY prueflos
    UNION ALL
    SELECT 'mchbh', count(*), matnr || werks || lgort || charg || lfgja || lfmon IS NULL
    FROM current_batch_stock_history GROUP BY matnr, werks, lgort, charg, lfgja, lfmon
    UNION ALL
    SELECT 'mardh', count(*), matnr || werks || lgort || lfgja || lfmon IS NULL
    FROM current_loose_stock_history GROUP BY matnr, werks, lgort, lfgja, lfmon
    UNION ALL
    SELECT 'mbewh', count(*), matnr || bwkey || lfgja || lfmon IS NULL
    FROM current_price_history GROUP BY matnr, bwkey, lfgja, lfmon
    UNION ALL
    SELECT 'mchb', count(*), matnr || werks || lgort || charg IS NULL
    FROM current_batch_stock GROUP BY matnr, werks, lgort, charg
    UNION ALL
    SELECT 'mard', count(*), matnr || werks || lgort IS NULL
    FROM current_loose_stock GROUP BY matnr, werks, lgort
    UNION ALL
    SELECT 'march_agg', count(*), matnr || werks || lfgja || lfmon IS NULL
    FROM in_transit_by_period GROUP BY matnr, werks, lfgja, lfmon
    UNION ALL
    SELECT 'mbew', count(*), matnr || bwkey IS NULL
    FROM current_prices GROUP BY matnr, bwkey
    UNION ALL
    SELECT 'marc', count(*), matnr || werks IS NULL
    FROM current_plant_settings GROUP BY matnr, werks
    UNION ALL
    SELECT 'mara', count(*), matnr IS NULL
    FROM current_materials GROUP BY matnr
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(copies) AS grain_count,
    count(*) FILTER (copies > 1) AS repeated_grains,
    count(*) FILTER (has_null) AS null_grains
FROM (SELECT table_name FROM silver_row_counts)
LEFT JOIN grains USING (table_name)
GROUP BY 1
