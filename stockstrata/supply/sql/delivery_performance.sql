-- Each supplier's monthly commitments, and those that receipts had covered by their day.
WITH due_days AS (
    SELECT
        ebeln,
        eindt,
        (
            SELECT coalesce(sum(menge), 0) FROM current_schedule_lines s
            WHERE s.ebeln = c.ebeln AND s.ebelp = c.ebelp AND s.eindt <= c.eindt
        ) AS required,
        (
            SELECT coalesce(sum(if(shkzg = 'H', -menge, menge)), 0) FROM current_movements m
            WHERE m.ebeln = c.ebeln AND m.ebelp = c.ebelp AND m.budat <= c.eindt
        ) AS received
    FROM (SELECT DISTINCT ebeln, ebelp, eindt FROM current_schedule_lines) c
    WHERE ebeln IS NOT NULL AND ebelp IS NOT NULL AND eindt <= DATE '2025-12-31'
)
SELECT
    lifnr AS supplier_id,
    date_trunc('month', eindt)::DATE AS due_month,
    count(*) AS commitments,
    count(*) FILTER (received >= required) AS met_commitments,
    coalesce(sum(required - received) FILTER (received < required), 0) AS missing_qty,
    met_commitments / commitments AS on_time_rate
FROM due_days
LEFT JOIN current_order_headers USING (ebeln)
GROUP BY 1, 2
