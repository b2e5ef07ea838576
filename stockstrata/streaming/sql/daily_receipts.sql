-- The distinct goods movements by posting day and plant.
SELECT
    posting_date,
    as_code(werks) AS plant_code,
    count(*) AS movement_count,
    coalesce(sum(moved) FILTER (shkzg IS DISTINCT FROM 'H'), 0) AS inward_qty,
    coalesce(sum(moved) FILTER (shkzg = 'H'), 0) AS outward_qty
FROM (
    SELECT DISTINCT
        as_code(r.ebeln) AS ebeln,
        as_code(r.ebelp) AS ebelp,
        as_code(r.belnr) AS belnr,
        shkzg,
        as_day(budat) AS posting_date,
        as_number(menge) AS moved
    FROM ekbe r
)
LEFT JOIN current_order_items USING (ebeln, ebelp)
WHERE posting_date IS NOT NULL
GROUP BY 1, 2
