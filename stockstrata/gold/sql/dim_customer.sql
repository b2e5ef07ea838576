-- The markets that have sales history.
SELECT row_number() OVER (ORDER BY market) AS customer_key, market AS customer_id
FROM (SELECT DISTINCT market FROM current_sales WHERE market <> 'UNKNOWN')
UNION ALL
SELECT -1, 'UNKNOWN'
