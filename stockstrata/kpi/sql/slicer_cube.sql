-- The headline measures for every combination of the four slicers.
SELECT
    grouping(year, month_number, matkl, customer_id)::INTEGER AS slice_level,
    year, month_number, matkl, customer_id,
    sum(actual) AS total_sales_history,
    sum(consensus) AS forecast_consensus,
    sum(budget) AS forecast_budget,
    1 - abs(sum(actual - consensus)) / nullif(sum(actual), 0) AS fca_consensus,
    sum(actual) / nullif(sum(budget), 0) AS budget_attainment
FROM (
    SELECT *, year(period_date)::INTEGER AS year, month(period_date)::INTEGER AS month_number
    FROM demand_cells
)
GROUP BY CUBE (year, month_number, matkl, customer_id)
HAVING count(*) > 0
