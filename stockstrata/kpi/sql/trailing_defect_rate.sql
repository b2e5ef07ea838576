-- The lots and defects of each plant and material group over three calendar months.
SELECT
    plant_code, matkl, period_date,
    sum(inspected) OVER recent AS inspection_lot_qty,
    sum(defective) OVER recent AS defective_qty,
    sum(defective) OVER recent / nullif(sum(inspected) OVER recent, 0) AS defect_rate
FROM (
    SELECT
        if(location_key IS NULL, NULL, plant_code) AS plant_code,
        matkl,
        as_key_month(date_key) AS period_date,
        sum(inspection_lot_qty) AS inspected,
        sum(defective_qty) AS defective
    FROM fact_batch_release_extern
    LEFT JOIN current_materials USING (matnr)
    WHERE date_key BETWEEN 20150101 AND 20351231
    GROUP BY 1, 2, 3
)
WINDOW recent AS (
    PARTITION BY plant_code, matkl ORDER BY period_date RANGE INTERVAL 2 MONTH PRECEDING
)
