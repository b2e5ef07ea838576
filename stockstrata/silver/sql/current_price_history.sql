-- Prices by material, valuation area and fiscal period.
SELECT
    as_material(r.matnr) AS matnr,
    as_code(r.bwkey) AS bwkey,
    as_int(r.lfgja) AS lfgja,
    as_int(r.lfmon) AS lfmon,
    as_number(r.stprs) AS stprs,
    as_number(r.verpr) AS verpr,
    as_number(r.peinh) AS peinh
FROM valuation r
WHERE tabname = 'MBEWH'
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_material(r.matnr), as_code(r.bwkey), as_int(r.lfgja), as_int(r.lfmon)
    ORDER BY ingestion_ts DESC, r.matnr NULLS FIRST, r.tabname NULLS FIRST, r.bwkey NULLS FIRST,
        r.lfgja NULLS FIRST, r.lfmon NULLS FIRST, r.stprs NULLS FIRST, r.verpr NULLS FIRST,
        r.peinh NULLS FIRST
)
