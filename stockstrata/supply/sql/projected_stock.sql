-- Each planned material's stock, rolled month by month through the first half of 2026.
WITH RECURSIVE demand AS (
    SELECT material AS matnr, period_date, sum(consensus_demand) AS qty
    FROM plan_figures
    WHERE material IS NOT NULL AND period_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'
    GROUP BY 1, 2
),
inbound AS (
    SELECT matnr, date_trunc('month', eindt)::DATE AS period_date, sum(s.menge) AS qty
    FROM current_schedule_lines s
    JOIN current_order_items USING (ebeln, ebelp)
    GROUP BY 1, 2
),
rolled AS (
    SELECT
        matnr,
        DATE '2025-12-01' AS period_date,
        NULL::DECIMAL(38,4) AS opening_qty,
        NULL::DECIMAL(38,4) AS inbound_qty,
        NULL::DECIMAL(38,4) AS forecast_qty,
        coalesce(sum(available_stock_qty) FILTER (tabname IN ('MARD', 'MCHB')), 0) AS closing_qty
    FROM (SELECT DISTINCT matnr FROM demand)
    LEFT JOIN stock_positions USING (matnr)
    GROUP BY matnr
    UNION ALL
    SELECT
        matnr,
        period_date,
        closing_qty,
        coalesce(inbound.qty, 0),
        coalesce(demand.qty, 0),
        greatest(closing_qty + coalesce(inbound.qty, 0) - coalesce(demand.qty, 0), 0)
    FROM (
        SELECT matnr, (period_date + INTERVAL 1 MONTH)::DATE AS period_date, closing_qty FROM rolled
    )
    LEFT JOIN inbound USING (matnr, period_date)
    LEFT JOIN demand USING (matnr, period_date)
    WHERE period_date <= DATE '2026-06-01'
)
SELECT *, greatest(forecast_qty - opening_qty - inbound_qty, 0) AS unmet_qty
FROM rolled
WHERE opening_qty IS NOT NULL
