-- Each delivered file's status, record counts and the file that it repeats.
SELECT
    file_id,
    file_name,
    status,
    column_count,
    record_count,
    short_records,
    long_records,
    nullif(first_value(file_id) OVER copies, file_id) AS copy_of
FROM delivered_files
LEFT JOIN (
    SELECT
        file_id,
        any_value(len(names))::INTEGER AS column_count,
        count(*) - 1 AS record_count,
        count(*) FILTER (len(fields) < len(names)) AS short_records,
        count(*) FILTER (len(fields) > len(names)) AS long_records
    FROM delivered_files
    JOIN delivered_lines USING (file_id)
    WHERE status = 'loadable'
    GROUP BY file_id
) USING (file_id)
WINDOW copies AS (PARTITION BY source_root, file_name, file_text ORDER BY arrived_ts, file_id)
