-- The records of the loadable files, each as a map from cleaned column name to value.
SELECT
    file_id,
    source_root,
    if(source_root IN ('erp', 'ibp'), source_name, NULL) AS source,
    arrived_ts,
    map(names, list_transform(list_resize(fields, len(names)), lambda x: nullif(x, ''))) AS record
FROM delivered_files
JOIN delivered_lines USING (file_id)
WHERE status = 'loadable' AND line_number > 1
