-- Sales and both forecasts by month and material type.
SELECT
    period_date,
    mtart,
    sum(actual) AS total_sales_history,
    sum(consensus) AS forecast_consensus,
    sum(ibp) AS forecast_ibp
FROM demand_cells
GROUP BY period_date, mtart
