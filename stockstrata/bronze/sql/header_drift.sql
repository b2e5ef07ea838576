-- For each column of each source: in how many files it comes, when, where and spelled how.
SELECT
    table_name,
    column_name,
    any_value(table_files) AS table_files,
    count(*) AS column_files,
    count(DISTINCT spelling) AS spellings,
    min(arrived_ts) AS first_seen,
    max(arrived_ts) AS last_seen,
    min(place)::INTEGER AS min_position,
    max(place)::INTEGER AS max_position
FROM (
    SELECT
        source_name AS table_name,
        count(*) OVER (PARTITION BY source_name) AS table_files,
        make_timestamp(epoch_us(arrived_ts)) AS arrived_ts,
        unnest(names) AS column_name,
        unnest(header) AS spelling,
        generate_subscripts(names, 1) AS place
    FROM delivered_files
    WHERE status = 'loadable' AND source_root IN ('erp', 'ibp')
)
GROUP BY table_name, column_name
