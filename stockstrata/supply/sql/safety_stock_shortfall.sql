-- The materials below safety stock in a plant, with what is on order.
SELECT
    matnr,
    plant_code,
    eisbe AS safety_stock,
    coalesce(available, 0) AS available_qty,
    eisbe - available_qty AS shortfall_qty,
    coalesce(on_order, 0) AS on_order_qty,
    greatest(shortfall_qty - on_order_qty, 0) AS uncovered_qty,
    plifz::BIGINT + webaz AS replenishment_days
FROM (SELECT *, werks AS plant_code FROM current_plant_settings)
LEFT JOIN (
    SELECT matnr, plant_code, sum(available_stock_qty) AS available
    FROM stock_positions
    WHERE tabname IN ('MARD', 'MCHB')
    GROUP BY matnr, plant_code
) USING (matnr, plant_code)
LEFT JOIN (
    SELECT matnr, plant_code, sum(open_quantity) AS on_order
    FROM fact_purchase_order
    WHERE open_quantity > 0
    GROUP BY matnr, plant_code
) USING (matnr, plant_code)
WHERE matnr IS NOT NULL AND plant_code IS NOT NULL AND eisbe > 0 AND available_qty < eisbe
