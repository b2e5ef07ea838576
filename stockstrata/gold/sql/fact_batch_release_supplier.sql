-- The inspection lots of supplier deliveries, with their standing decision.
SELECT
    f.prueflos, f.matnr, plant_code, batch_code, date_key, ud_code, ud_date,
    product_key, location_key, batch_key, inspection_lot_qty, inspected_qty, defective_qty
FROM fact_batch_release_extern f
JOIN current_lots l ON l.prueflos IS NOT DISTINCT FROM f.prueflos
LEFT JOIN standing_decisions d ON d.prueflos = f.prueflos
WHERE l.art = '01'
