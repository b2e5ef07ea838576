-- The current record of each supplier.
SELECT
    as_supplier(r.lifnr) AS lifnr,
    name1,
    as_code(r.land1) AS land1
FROM (
    SELECT
        record['lifnr'] AS lifnr,
        record['name1'] AS name1,
        record['land1'] AS land1,
        arrived_ts AS ingestion_ts
    FROM delivered_records
    WHERE source = 'lfa1'
) r
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_supplier(r.lifnr)
    ORDER BY ingestion_ts DESC, r.lifnr NULLS FIRST, r.name1 NULLS FIRST, r.land1 NULLS FIRST
)
