-- The records and non-null values of every loaded file.
SELECT
    file_id,
    source AS table_name,
    count(*) AS record_count,
    sum(list_count(map_values(record)))::BIGINT AS filled_count
FROM delivered_records
WHERE source IS NOT NULL
GROUP BY file_id, source
