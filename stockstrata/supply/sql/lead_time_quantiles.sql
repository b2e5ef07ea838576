-- Percentiles of the days from order to goods receipt, by supplier and in all.
SELECT
    coalesce(lifnr, 'ALL') AS supplier_id,
    count(*) AS receipt_count,
    quantile_disc(budat - aedat, 0.5)::INTEGER AS p50_days,
    quantile_disc(budat - aedat, 0.9)::INTEGER AS p90_days,
    quantile_disc(budat - aedat, 0.99)::INTEGER AS p99_days
FROM current_movements
JOIN current_order_headers USING (ebeln)
WHERE bwart = '101' AND lifnr IS NOT NULL
    AND aedat >= DATE '2015-01-01' AND budat BETWEEN aedat AND DATE '2035-12-31'
GROUP BY ROLLUP (lifnr)
HAVING count(*) > 0
