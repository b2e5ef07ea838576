-- Monthly sales less consensus by customer, and its change from the calendar month before.
WITH months AS (
    SELECT
        customer_id,
        period_date,
        sum(actual) AS actual_quantity,
        sum(consensus) AS forecast_consensus,
        actual_quantity - forecast_consensus AS variance_qty,
        variance_qty / nullif(actual_quantity, 0) AS variance_share
    FROM demand_cells
    GROUP BY customer_id, period_date
)
SELECT m.*, m.variance_qty - earlier.variance_qty AS variance_change
FROM months m
LEFT JOIN months earlier
    ON earlier.customer_id IS NOT DISTINCT FROM m.customer_id
    AND earlier.period_date = m.period_date - INTERVAL 1 MONTH
