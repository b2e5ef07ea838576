-- The current settings of each material in each plant.
SELECT
    as_material(r.matnr) AS matnr,
    as_code(r.werks) AS werks,
    as_int(r.plifz) AS plifz,
    as_int(r.webaz) AS webaz,
    as_number(r.eisbe) AS eisbe,
    coalesce(xchar = 'X', false) AS batch_management_flag
FROM marc r
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_material(r.matnr), as_code(r.werks)
    ORDER BY ingestion_ts DESC, r.matnr NULLS FIRST, r.werks NULLS FIRST, r.plifz NULLS FIRST,
        r.webaz NULLS FIRST, r.eisbe NULLS FIRST, r.xchar NULLS FIRST
)
