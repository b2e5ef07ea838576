-- Present stock joined to its material's prices in all valuation areas, pair by pair.
WITH stock AS (
    SELECT * FROM stock_positions WHERE tabname IN ('MARD', 'MCHB') AND matnr IS NOT NULL
),
fanned AS (
    SELECT
        matnr,
        count(*) AS fanned_rows,
        sum(total_stock_qty) AS fanned_qty,
        coalesce(sum(total_stock_qty * cost), 0) AS value_by_material,
        coalesce(sum(total_stock_qty * cost) FILTER (bwkey = plant_code), 0) AS value_by_plant
    FROM stock
    LEFT JOIN (SELECT *, stprs / nullif(peinh, 0) AS cost FROM current_prices) USING (matnr)
    GROUP BY matnr
)
SELECT
    matnr, stock_rows,
    coalesce(areas, 0) AS valuation_rows,
    fanned_rows, stock_qty, fanned_qty, value_by_material, value_by_plant
FROM (
    SELECT matnr, count(*) AS stock_rows, sum(total_stock_qty) AS stock_qty
    FROM stock
    GROUP BY matnr
)
JOIN fanned USING (matnr)
LEFT JOIN (SELECT matnr, count(*) AS areas FROM current_prices GROUP BY matnr) USING (matnr)
