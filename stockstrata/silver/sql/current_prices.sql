-- Present prices. The unit cost is divided in integers, as decimal division would give a double.
SELECT
    as_material(r.matnr) AS matnr,
    as_code(r.bwkey) AS bwkey,
    as_number(r.stprs) AS stprs,
    as_number(r.peinh) AS peinh,
    (
        sign(as_number(r.stprs)) * sign(as_number(r.peinh)) * (
            (abs(as_number(r.stprs))::DECIMAL(38,4) * 10000)::HUGEINT * 100000000000000000000
            + (abs(as_number(r.peinh))::DECIMAL(38,4) * 10000)::HUGEINT // 2
        ) // nullif(abs(as_number(r.peinh))::DECIMAL(38,4) * 10000, 0)::HUGEINT
    )::DECIMAL(38,0) * 0.00000000000000000001 AS effective_unit_cost
FROM valuation r
WHERE tabname = 'MBEW'
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_material(r.matnr), as_code(r.bwkey)
    ORDER BY ingestion_ts DESC, r.matnr NULLS FIRST, r.tabname NULLS FIRST, r.bwkey NULLS FIRST,
        r.lfgja NULLS FIRST, r.lfmon NULLS FIRST, r.stprs NULLS FIRST, r.verpr NULLS FIRST,
        r.peinh NULLS FIRST
)
