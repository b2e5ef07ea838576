-- The current row of each purchase order item.
SELECT
    as_code(r.ebeln) AS ebeln,
    as_code(r.ebelp) AS ebelp,
    as_material(r.matnr) AS matnr,
    werks,
    lgort,
    meins,
    as_number(r.menge) AS menge,
    as_number(r.netpr) AS netpr,
    as_number(r.netwr) AS netwr,
    aedat,
    txz01
FROM ekpo r
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_code(r.ebeln), as_code(r.ebelp)
    ORDER BY ingestion_ts DESC, r.ebeln NULLS FIRST, r.ebelp NULLS FIRST, r.matnr NULLS FIRST,
        r.werks NULLS FIRST, r.lgort NULLS FIRST, r.meins NULLS FIRST, r.menge NULLS FIRST,
        r.netpr NULLS FIRST, r.netwr NULLS FIRST, r.aedat NULLS FIRST, r.txz01 NULLS FIRST
)
