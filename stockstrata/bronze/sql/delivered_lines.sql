-- Every line with content of every delivered file, numbered from 1 and cut into unquoted fields.
SELECT
    file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY place) AS line_number,
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda field: CASE
            WHEN starts_with(field, '"') THEN
                replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            ELSE field
        END
    ) AS fields
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (
        SELECT
            file_id,
            regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM extract_files
    )
)
WHERE regexp_matches(line, '\S')
