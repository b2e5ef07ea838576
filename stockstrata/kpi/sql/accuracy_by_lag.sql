-- Accuracy and bias of the consensus by target year and lag.
SELECT
    year(target_date)::INTEGER AS year,
    date_diff('month', snapshot_date, target_date)::INTEGER AS lag_months,
    count(*) AS cell_count,
    coalesce(sum(actual_qty), 0) AS actual_quantity,
    sum(i.forecast_consensus) AS forecast_consensus,
    sum(abs(coalesce(actual_qty, 0) - i.forecast_consensus)) AS absolute_error,
    (sum(i.forecast_consensus) - actual_quantity) / nullif(actual_quantity, 0) AS bias,
    1 - absolute_error / nullif(actual_quantity, 0) AS fca_weighted
FROM (SELECT * FROM current_forecast_issues WHERE COLUMNS(*) IS NOT NULL) i
LEFT JOIN (SELECT *, period_date AS target_date FROM current_sales)
    USING (material, market, target_date)
WHERE year BETWEEN 2015 AND 2025 AND lag_months BETWEEN 1 AND 12
GROUP BY 1, 2
