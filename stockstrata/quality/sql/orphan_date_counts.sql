-- For each date key of each fact, the rows that the calendar doesn't cover.
SELECT
    table_name,
    key_column,
    count(is_row) AS row_count,
    count(is_row) - count(day_key) AS null_rows,
    count(day_key) FILTER (date_key IS NULL) AS outside_rows,
    count(is_row) - count(date_key) AS orphan_rows,
    min(day_key) AS min_key,
    max(day_key) AS max_key
FROM (
    SELECT
        table_name, key_column, is_row,
        if(key_column = 'date_key', date_key, snapshot_key) AS day_key
    FROM (
        SELECT table_name, 'date_key' AS key_column FROM fact_dimensions
        UNION ALL
        SELECT 'fact_demand_forecast_snapshot', 'snapshot_key'
    )
    LEFT JOIN (SELECT *, true AS is_row FROM all_fact_rows) USING (table_name)
)
LEFT JOIN dim_date ON date_key = day_key
GROUP BY table_name, key_column
