-- The current row of each goods movement.
SELECT
    as_code(r.ebeln) AS ebeln,
    as_code(r.ebelp) AS ebelp,
    as_code(r.belnr) AS belnr,
    bwart,
    shkzg,
    as_day(r.budat) AS budat,
    as_number(r.menge) AS menge
FROM ekbe r
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_code(r.ebeln), as_code(r.ebelp), as_code(r.belnr)
    ORDER BY ingestion_ts DESC, r.ebeln NULLS FIRST, r.ebelp NULLS FIRST, r.belnr NULLS FIRST,
        r.bwart NULLS FIRST, r.shkzg NULLS FIRST, r.budat NULLS FIRST, r.menge NULLS FIRST
)
