-- Present stock at the highest unit cost that its material has in any valuation area.
SELECT f.* REPLACE (round(total_stock_qty * coalesce(cost, 0), 6) AS total_stock_value)
FROM fact_inventory f
LEFT JOIN (
    SELECT matnr, max(effective_unit_cost) AS cost FROM current_prices GROUP BY matnr
) USING (matnr)
