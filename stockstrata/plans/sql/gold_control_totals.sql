-- The rows of every gold table, with the dates and the main quantity of each fact.
SELECT
    dimension_name AS table_name,
    count(*) AS row_count,
    NULL::BIGINT AS date_count,
    NULL::DECIMAL(38,4) AS quantity_total
FROM all_members
GROUP BY dimension_name
UNION ALL
SELECT
    d.table_name,
    count(f.table_name),
    count(DISTINCT coalesce(date_key, 0)) FILTER (f.table_name IS NOT NULL),
    sum(coalesce(
        total_stock_qty, order_quantity, actual_quantity, forecast_consensus, inspection_lot_qty, 0
    ))
FROM fact_dimensions d
LEFT JOIN all_fact_rows f ON f.table_name = d.table_name
GROUP BY d.table_name
