-- Every delivered file with its header, its cleaned column names and whether it can be loaded.
SELECT
    extract_files.*,
    lower(left(file_name, -4)) AS source_name,
    fields AS header,
    list_transform(
        fields,
        lambda field: regexp_replace(
            replace(lower(regexp_replace(field, '^\s+|\s+$', '', 'g')), ' ', '_'),
            '[^a-z0-9_]', '', 'g'
        )
    ) AS names,
    CASE
        WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
        WHEN fields IS NULL THEN 'empty'
        WHEN list_contains(names, '') OR list_unique(names) < len(names) THEN 'bad_header'
        ELSE 'loadable'
    END AS status
FROM extract_files
LEFT JOIN (SELECT * FROM delivered_lines WHERE line_number = 1) USING (file_id)
