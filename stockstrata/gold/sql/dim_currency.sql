-- The currencies of the current order headers.
SELECT row_number() OVER (ORDER BY waers) AS currency_key, waers AS currency_code
FROM (SELECT DISTINCT waers FROM current_order_headers WHERE waers <> 'UNKNOWN')
UNION ALL
SELECT -1, 'UNKNOWN'
