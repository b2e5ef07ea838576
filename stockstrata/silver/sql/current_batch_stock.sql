-- Present batch stock.
SELECT
    as_material(r.matnr) AS matnr,
    as_code(r.werks) AS werks,
    as_code(r.lgort) AS lgort,
    as_code(r.charg) AS charg,
    as_number(r.clabs) AS clabs,
    as_number(r.cinsm) AS cinsm,
    as_number(r.cspem) AS cspem
FROM stock_levels r
WHERE tabname = 'MCHB'
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_material(r.matnr), as_code(r.werks), as_code(r.lgort), as_code(r.charg)
    ORDER BY ingestion_ts DESC, r.matnr NULLS FIRST, r.tabname NULLS FIRST, r.werks NULLS FIRST,
        r.lgort NULLS FIRST, r.charg NULLS FIRST, r.lfgja NULLS FIRST, r.lfmon NULLS FIRST,
        r.labst NULLS FIRST, r.insme NULLS FIRST, r.speme NULLS FIRST, r.clabs NULLS FIRST,
        r.cinsm NULLS FIRST, r.cspem NULLS FIRST
)
