-- Monthly sales against the consensus as issued three and six months before.
SELECT
    period_date,
    coalesce(sum(actual_qty), 0) AS actual_quantity,
    sum(forecast_consensus) FILTER (lag_months = 3) AS forecast_lag3,
    sum(forecast_consensus) FILTER (lag_months = 6) AS forecast_lag6,
    1 - abs(actual_quantity - forecast_lag3) / nullif(actual_quantity, 0) AS fca_lag3,
    1 - abs(actual_quantity - forecast_lag6) / nullif(actual_quantity, 0) AS fca_lag6
FROM lagged_demand
GROUP BY period_date
