-- Consensus accuracy and budget attainment by year and customer.
SELECT
    year(period_date)::INTEGER AS year,
    customer_id,
    sum(actual) AS actual_quantity,
    sum(consensus) AS forecast_consensus,
    sum(budget) AS forecast_budget,
    1 - abs(sum(actual - consensus)) / nullif(sum(actual), 0) AS fca_consensus,
    sum(actual) / nullif(sum(budget), 0) AS budget_attainment
FROM demand_cells
GROUP BY 1, 2
