-- The order items still open after their last scheduled delivery.
SELECT
    ebeln, ebelp, matnr, plant_code, supplier_id,
    name1 AS supplier_name,
    next_schedule_date AS due_date,
    (DATE '2025-12-31' - due_date)::INTEGER AS days_overdue,
    scheduled_qty::DECIMAL(38,4) AS scheduled_qty,
    open_quantity::DECIMAL(38,4) AS open_quantity
FROM fact_purchase_order
JOIN schedule_by_item USING (ebeln, ebelp)
LEFT JOIN current_suppliers ON lifnr = supplier_id
WHERE open_quantity > 0 AND next_schedule_date < DATE '2025-12-31'
