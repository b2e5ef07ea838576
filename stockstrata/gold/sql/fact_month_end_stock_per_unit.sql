-- Month-end stock at the moving average price of one unit, divided in integers to 20 places.
WITH scaled AS (
    SELECT
        matnr, bwkey AS plant_code, lfgja, lfmon,
        (verpr::DECIMAL(38,4) * 10000)::HUGEINT * 100000000000000000000 AS price,
        nullif(peinh::DECIMAL(38,4) * 10000, 0)::HUGEINT AS units,
        sign(price) * sign(units) * ((abs(price) + abs(units) // 2) // abs(units)) AS quotient,
        quotient::DECIMAL(38,0) * 0.00000000000000000001 AS unit_price
    FROM current_price_history
)
SELECT f.* REPLACE (round(total_stock_qty * coalesce(unit_price, 0), 6) AS total_stock_value)
FROM fact_inventory_month_end_stock f
LEFT JOIN scaled USING (matnr, plant_code, lfgja, lfmon)
