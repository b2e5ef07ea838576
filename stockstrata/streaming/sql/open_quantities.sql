-- The delivered and open quantity of each order item that has goods movements.
SELECT
    ebeln, ebelp, movement_count, last_posting, order_quantity, delivered_quantity,
    order_quantity - delivered_quantity AS open_quantity
FROM (
    SELECT
        as_code(r.ebeln) AS ebeln,
        as_code(r.ebelp) AS ebelp,
        count(*) AS movement_count,
        max(as_day(budat)) AS last_posting,
        coalesce(sum(as_number(menge)), 0) AS delivered_quantity
    FROM ekbe r
    WHERE r.ebeln IS NOT NULL AND r.ebelp IS NOT NULL
    GROUP BY 1, 2
)
LEFT JOIN (SELECT ebeln, ebelp, coalesce(menge, 0) AS order_quantity FROM current_order_items)
    USING (ebeln, ebelp)
