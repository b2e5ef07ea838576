-- The current material ledger record of each material, valuation area and period.
SELECT
    as_material(r.matnr) AS matnr,
    as_code(r.bwkey) AS bwkey,
    as_int(r.bdatj) AS bdatj,
    as_int(r.poper) AS poper,
    as_number(r.stprs) AS stprs,
    as_number(r.pvprs) AS pvprs,
    as_number(r.peinh) AS peinh
FROM (
    SELECT
        record['matnr'] AS matnr,
        record['bwkey'] AS bwkey,
        record['bdatj'] AS bdatj,
        record['poper'] AS poper,
        record['stprs'] AS stprs,
        record['pvprs'] AS pvprs,
        record['peinh'] AS peinh,
        arrived_ts AS ingestion_ts
    FROM delivered_records
    WHERE source = 'ckmlcr'
) r
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_material(r.matnr), as_code(r.bwkey), as_int(r.bdatj), as_int(r.poper)
    ORDER BY ingestion_ts DESC, r.matnr NULLS FIRST, r.bwkey NULLS FIRST, r.bdatj NULLS FIRST,
        r.poper NULLS FIRST, r.stprs NULLS FIRST, r.pvprs NULLS FIRST, r.peinh NULLS FIRST
)
