-- The errors of both forecasts by month and material group.
SELECT
    period_date,
    matkl,
    sum(actual) AS actual_quantity,
    sum(consensus) AS forecast_consensus,
    sum(ibp) AS forecast_ibp,
    forecast_ibp - forecast_consensus AS forecast_gap,
    sum(abs(actual - consensus)) AS consensus_error,
    sum(abs(actual - ibp)) AS ibp_error,
    CASE sign(consensus_error - ibp_error)
        WHEN -1 THEN 'consensus' WHEN 1 THEN 'ibp' ELSE 'tie'
    END AS closer
FROM demand_cells
GROUP BY period_date, matkl
