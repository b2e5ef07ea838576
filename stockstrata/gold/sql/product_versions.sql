-- Each span of days in which a material's attributes stayed the same.
WITH daily AS (
    SELECT
        as_material(r.matnr) AS matnr,
        make_timestamp(epoch_us(ingestion_ts))::DATE AS day,
        {mtart: mtart, matkl: matkl, meins: meins, ersda: as_day(ersda)} AS attributes
    FROM mara r
    WHERE r.matnr IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_material(r.matnr), day
        ORDER BY ingestion_ts DESC, r.matnr NULLS FIRST, ersda NULLS FIRST, mtart NULLS FIRST,
            matkl NULLS FIRST, meins NULLS FIRST
    )
),
starts AS (
    SELECT * FROM daily
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY matnr ORDER BY day)
)
SELECT
    row_number() OVER (ORDER BY matnr, day) AS product_key,
    matnr,
    attributes.*,
    day AS effective_from_date,
    lead(day) OVER (PARTITION BY matnr ORDER BY day) - 1 AS effective_to_date,
    effective_to_date IS NULL AS is_current_flag
FROM starts
