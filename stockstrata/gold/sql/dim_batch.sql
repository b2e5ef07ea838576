-- The batches in present stock.
SELECT row_number() OVER (ORDER BY matnr, charg) AS batch_key, matnr, charg AS batch_code
FROM (SELECT DISTINCT matnr, charg FROM current_batch_stock WHERE charg IS NOT NULL)
UNION ALL
SELECT -1, 'UNKNOWN', 'NO_BATCH'
