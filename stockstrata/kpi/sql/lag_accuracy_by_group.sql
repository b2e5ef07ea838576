-- Yearly sales of each material group against the consensus at lags of three and six months.
SELECT
    year(period_date)::INTEGER AS year,
    matkl,
    coalesce(sum(actual_qty), 0) AS total_sales_history,
    sum(forecast_consensus) FILTER (lag_months = 3) AS forecast_lag3,
    sum(forecast_consensus) FILTER (lag_months = 6) AS forecast_lag6,
    1 - abs(total_sales_history - forecast_lag3) / nullif(total_sales_history, 0) AS fca_lag3,
    1 - abs(total_sales_history - forecast_lag6) / nullif(total_sales_history, 0) AS fca_lag6
FROM lagged_demand
LEFT JOIN current_materials ON matnr = material
GROUP BY 1, 2
