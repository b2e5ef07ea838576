-- The current record of each delivery schedule line.
SELECT
    as_code(r.ebeln) AS ebeln,
    as_code(r.ebelp) AS ebelp,
    as_code(r.etenr) AS etenr,
    as_day(r.eindt) AS eindt,
    as_number(r.menge) AS menge
FROM (
    SELECT
        record['ebeln'] AS ebeln,
        record['ebelp'] AS ebelp,
        record['etenr'] AS etenr,
        record['eindt'] AS eindt,
        record['menge'] AS menge,
        arrived_ts AS ingestion_ts
    FROM delivered_records
    WHERE source = 'eket'
) r
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_code(r.ebeln), as_code(r.ebelp), as_code(r.etenr)
    ORDER BY ingestion_ts DESC, r.ebeln NULLS FIRST, r.ebelp NULLS FIRST, r.etenr NULLS FIRST,
        r.eindt NULLS FIRST, r.menge NULLS FIRST
)
