-- The current row of each material.
SELECT
    as_material(r.matnr) AS matnr,
    as_day(r.ersda) AS ersda,
    mtart,
    matkl,
    meins
FROM mara r
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_material(r.matnr)
    ORDER BY ingestion_ts DESC, r.matnr NULLS FIRST, r.ersda NULLS FIRST, r.mtart NULLS FIRST,
        r.matkl NULLS FIRST, r.meins NULLS FIRST
)
