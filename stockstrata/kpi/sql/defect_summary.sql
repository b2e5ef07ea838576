-- Lots and defects by product, plant and batch.
SELECT
    if(product_key IS NULL, NULL, f.matnr) AS matnr,
    if(location_key IS NULL, NULL, f.plant_code) AS plant_code,
    if(batch_key IS NULL, NULL, f.batch_code) AS batch_code,
    count(*) AS lot_count,
    count(*) FILTER (f.defective_qty > 0) AS defective_lots,
    count(*) FILTER (art <> '01') AS internal_lots,
    sum(f.inspection_lot_qty) AS inspection_lot_qty,
    sum(f.defective_qty) AS defective_qty,
    coalesce(sum(f.defective_qty) FILTER (art <> '01'), 0) AS internal_defective_qty,
    sum(f.defective_qty) / nullif(sum(f.inspection_lot_qty), 0) AS defect_rate
FROM fact_batch_release_extern f
JOIN current_lots l ON l.prueflos IS NOT DISTINCT FROM f.prueflos
GROUP BY 1, 2, 3
