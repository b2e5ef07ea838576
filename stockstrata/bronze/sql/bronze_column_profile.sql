-- What each column of each bronze table holds.
SELECT
    table_name,
    column_name,
    count(record) AS row_count,
    count(record[column_name]) AS filled_count,
    min(record[column_name]) AS min_value,
    max(record[column_name]) AS max_value
FROM header_drift
LEFT JOIN delivered_records ON source = table_name
GROUP BY table_name, column_name
