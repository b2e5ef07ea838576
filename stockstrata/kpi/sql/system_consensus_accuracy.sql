-- Sales against the planning system's own consensus and its snapshots, by month, year and in all.
SELECT
    year(period_date)::INTEGER AS year,
    month(period_date)::INTEGER AS month_number,
    coalesce(sum(actual_qty), 0) AS actual_quantity,
    coalesce(sum(ibp_consensus_forecast), 0) AS forecast_ibp_consensus,
    sum(snapshots[3]) AS forecast_lag3,
    sum(snapshots[6]) AS forecast_lag6,
    1 - abs(actual_quantity - forecast_ibp_consensus) / nullif(actual_quantity, 0)
        AS fca_ibp_consensus,
    1 - abs(actual_quantity - forecast_lag3) / nullif(actual_quantity, 0) AS fca_lag3,
    1 - abs(actual_quantity - forecast_lag6) / nullif(actual_quantity, 0) AS fca_lag6
FROM (SELECT * FROM current_sales UNION ALL BY NAME SELECT * FROM current_plans)
WHERE year(period_date) BETWEEN 2015 AND 2035
GROUP BY ROLLUP (1, 2)
HAVING count(*) > 0
