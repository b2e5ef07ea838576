-- Consensus accuracy by year and customer, on totals and on the errors of single cells.
SELECT
    year(period_date)::INTEGER AS year,
    customer_id,
    sum(actual) AS actual_quantity,
    sum(consensus) AS forecast_consensus,
    sum(abs(actual - consensus)) AS absolute_error,
    1 - abs(sum(actual - consensus)) / nullif(sum(actual), 0) AS fca_consensus,
    1 - absolute_error / nullif(sum(actual), 0) AS fca_weighted
FROM demand_cells
GROUP BY 1, 2
