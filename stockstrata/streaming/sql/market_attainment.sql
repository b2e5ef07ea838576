-- Budget attainment and consensus accuracy by market and month.
SELECT
    market,
    period_date,
    coalesce(sum(actual_qty), 0) AS actual_quantity,
    coalesce(sum(consensus_demand), 0) AS forecast_consensus,
    coalesce(sum(budget_volumes), 0) AS forecast_budget,
    1 - abs(actual_quantity - forecast_consensus) / nullif(actual_quantity, 0) AS fca_consensus,
    actual_quantity / nullif(forecast_budget, 0) AS budget_attainment
FROM (SELECT * FROM current_sales UNION ALL BY NAME SELECT * FROM plan_figures)
WHERE year(period_date) BETWEEN 2015 AND 2035
GROUP BY market, period_date
