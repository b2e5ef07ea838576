-- The inspection lots that are no supplier deliveries.
SELECT f.*
FROM fact_batch_release_extern f
JOIN current_lots l ON l.prueflos IS NOT DISTINCT FROM f.prueflos
WHERE l.art <> '01'
