-- Each product and customer's totals and accuracy over the last three and twelve months.
SELECT
    m.matnr,
    m.customer_id,
    m.period_date,
    sum(e.actual) FILTER (e.period_date > m.period_date - INTERVAL 3 MONTH) AS actual_3m,
    sum(e.consensus) FILTER (e.period_date > m.period_date - INTERVAL 3 MONTH) AS forecast_3m,
    sum(e.actual) AS actual_12m,
    sum(e.consensus) AS forecast_12m,
    1 - abs(actual_3m - forecast_3m) / nullif(actual_3m, 0) AS fca_3m,
    1 - abs(actual_12m - forecast_12m) / nullif(actual_12m, 0) AS fca_12m
FROM demand_cells m
JOIN demand_cells e
    ON e.matnr IS NOT DISTINCT FROM m.matnr
    AND e.customer_id IS NOT DISTINCT FROM m.customer_id
    AND date_diff('month', e.period_date, m.period_date) BETWEEN 0 AND 11
GROUP BY 1, 2, 3
