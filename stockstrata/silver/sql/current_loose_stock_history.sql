-- Month-end stock outside batches.
SELECT
    as_material(r.matnr) AS matnr,
    as_code(r.werks) AS werks,
    as_code(r.lgort) AS lgort,
    as_int(r.lfgja) AS lfgja,
    as_int(r.lfmon) AS lfmon,
    as_number(r.labst) AS labst,
    as_number(r.insme) AS insme,
    as_number(r.speme) AS speme
FROM stock_levels r
WHERE tabname = 'MARDH'
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_material(r.matnr), as_code(r.werks), as_code(r.lgort), as_int(r.lfgja),
        as_int(r.lfmon)
    ORDER BY ingestion_ts DESC, r.matnr NULLS FIRST, r.tabname NULLS FIRST, r.werks NULLS FIRST,
        r.lgort NULLS FIRST, r.charg NULLS FIRST, r.lfgja NULLS FIRST, r.lfmon NULLS FIRST,
        r.labst NULLS FIRST, r.insme NULLS FIRST, r.speme NULLS FIRST, r.clabs NULLS FIRST,
        r.cinsm NULLS FIRST, r.cspem NULLS FIRST
)
