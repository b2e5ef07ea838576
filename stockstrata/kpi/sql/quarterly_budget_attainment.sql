-- Sales against budget by quarter and material group.
SELECT
    year(period_date)::INTEGER AS year,
    quarter(period_date)::INTEGER AS quarter,
    matkl,
    sum(actual) AS total_sales_history,
    sum(budget) AS forecast_budget,
    sum(actual) / nullif(sum(budget), 0) AS budget_attainment
FROM demand_cells
GROUP BY 1, 2, 3
