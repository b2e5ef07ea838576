-- Every product, and how it differs from what was loaded before April 2024.
WITH first_load AS (
    SELECT as_material(r.matnr) AS matnr, (mtart, matkl, meins, as_day(ersda)) AS attributes
    FROM mara r
    WHERE ingestion_ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_material(r.matnr)
        ORDER BY ingestion_ts DESC, r.matnr NULLS FIRST, ersda NULLS FIRST, mtart NULLS FIRST,
            matkl NULLS FIRST, meins NULLS FIRST
    )
)
SELECT
    p.matnr,
    product_key,
    if(attributes IS NULL, NULL, product_key) AS previous_key,
    mtart, matkl, meins, ersda,
    CASE
        WHEN attributes IS NULL THEN 'inserted'
        WHEN attributes IS DISTINCT FROM (mtart, matkl, meins, ersda) THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM dim_product p
LEFT JOIN first_load f ON f.matnr IS NOT DISTINCT FROM p.matnr
WHERE product_key > 0
