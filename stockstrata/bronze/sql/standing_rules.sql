-- The source column behind each business name that the mapping sheets include.
WITH issued AS (
    SELECT
        record['source_table'] AS source_table,
        regexp_replace(
            replace(lower(regexp_replace(record['source_column'], '^\s+|\s+$', '', 'g')), ' ', '_'),
            '[^a-z0-9_]', '', 'g'
        ) AS source_column,
        record['business_name'] AS business_name,
        record['include_in_gold'] AS flag,
        arrived_ts
    FROM delivered_records
    WHERE source_root = 'mapping'
),
standing AS (
    SELECT * FROM issued
    WHERE source_table IS NOT NULL AND source_column IS NOT NULL AND business_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_table, source_column
        ORDER BY arrived_ts DESC, business_name, as_int(flag) DESC NULLS LAST
    )
)
SELECT source_table, business_name, min(source_column) AS source_column
FROM standing
WHERE as_int(flag) = 1
GROUP BY source_table, business_name
