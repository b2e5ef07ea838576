-- The quantity of all goods movements of each order item.
SELECT
    as_code(r.ebeln) AS ebeln,
    as_code(r.ebelp) AS ebelp,
    sum(as_number(menge))::DECIMAL(28,4) AS delivered_qty
FROM ekbe r
GROUP BY 1, 2
