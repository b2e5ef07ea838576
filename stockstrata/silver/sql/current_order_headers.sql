-- The current header of each purchase order.
SELECT
    as_code(r.ebeln) AS ebeln,
    as_supplier(r.lifnr) AS lifnr,
    as_code(r.waers) AS waers,
    as_day(r.aedat) AS aedat
FROM ekko r
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_code(r.ebeln)
    ORDER BY ingestion_ts DESC, r.ebeln NULLS FIRST, r.lifnr NULLS FIRST, r.waers NULLS FIRST,
        r.aedat NULLS FIRST
)
