-- What each column holds that the standing rules of the mapping sheets include.
SELECT
    source_table,
    business_name,
    source_column,
    count(record) AS row_count,
    count(record[source_column]) AS filled_count,
    min(record[source_column]) AS min_value,
    max(record[source_column]) AS max_value
FROM standing_rules
LEFT JOIN delivered_records ON source = source_table
GROUP BY source_table, business_name, source_column
