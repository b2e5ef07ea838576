-- The accuracy of the planning system's forecast by year and product.
SELECT
    year(period_date)::INTEGER AS year,
    matnr,
    sum(actual) AS total_sales_history,
    sum(ibp) AS forecast_ibp,
    1 - abs(sum(actual - ibp)) / nullif(sum(actual), 0) AS fca_ibp
FROM demand_cells
GROUP BY 1, 2
