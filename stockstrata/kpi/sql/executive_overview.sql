-- The headline measures by month, by year and in all.
SELECT
    year(period_date)::INTEGER AS year,
    month(period_date)::INTEGER AS month_number,
    sum(actual) AS total_sales_history,
    sum(consensus) AS forecast_consensus,
    sum(ibp) AS forecast_ibp,
    sum(budget) AS forecast_budget,
    1 - abs(sum(actual - consensus)) / nullif(sum(actual), 0) AS fca_consensus,
    1 - abs(sum(actual - ibp)) / nullif(sum(actual), 0) AS fca_ibp,
    sum(actual) / nullif(sum(budget), 0) AS budget_attainment
FROM demand_cells
GROUP BY ROLLUP (1, 2)
HAVING count(*) > 0
