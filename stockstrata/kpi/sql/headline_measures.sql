-- Measures of all eight facts by month and material group.
SELECT
    if(date_key BETWEEN 20150101 AND 20351231, as_key_month(date_key), NULL) AS period_date,
    matkl,
    coalesce(sum(actual_quantity), 0) AS total_sales_history,
    coalesce(sum(planned), 0) AS forecast_consensus,
    1 - abs(total_sales_history - coalesce(sum(planned), 0)) / nullif(total_sales_history, 0)
        AS fca_consensus,
    1 - abs(total_sales_history - sum(issued_early)) / nullif(total_sales_history, 0) AS fca_lag3,
    total_sales_history / nullif(sum(forecast_budget), 0) AS budget_attainment,
    coalesce(sum(order_quantity), 0) AS order_quantity,
    coalesce(sum(open_quantity), 0) AS open_quantity,
    coalesce(sum(total_stock_value), 0) AS stock_value,
    coalesce(sum(total_stock_qty) FILTER (table_name = 'fact_inventory_month_end_stock'), 0)
        AS month_end_stock_qty,
    sum(defective_qty) FILTER (table_name = 'fact_batch_release_extern')
        / nullif(sum(inspection_lot_qty) FILTER (table_name = 'fact_batch_release_extern'), 0)
        AS defect_rate,
    coalesce(sum(defective_qty) FILTER (table_name = 'fact_batch_release_internal'), 0)
        AS internal_defective_qty
FROM (
    SELECT
        *,
        if(table_name = 'fact_demand_forecast', forecast_consensus, NULL) AS planned,
        CASE date_diff('month', as_key_month(snapshot_key), as_key_month(date_key))
            WHEN 3 THEN forecast_consensus
        END AS issued_early
    FROM all_fact_rows
)
LEFT JOIN current_materials USING (matnr)
GROUP BY 1, 2
