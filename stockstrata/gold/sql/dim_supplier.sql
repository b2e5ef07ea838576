-- The suppliers of the current order headers.
SELECT row_number() OVER (ORDER BY lifnr) AS supplier_key, lifnr AS supplier_id
FROM (SELECT DISTINCT lifnr FROM current_order_headers WHERE lifnr IS NOT NULL)
UNION ALL
SELECT -1, 'UNKNOWN'
