-- One row for each readable snapshot cell of the current plan rows.
SELECT
    material,
    market,
    period_date AS target_date,
    (period_date - to_months(lag_months))::DATE AS snapshot_date,
    lag_months,
    snapshots[lag_months] AS forecast_consensus
FROM (SELECT *, generate_subscripts(snapshots, 1)::INTEGER AS lag_months FROM current_plans)
WHERE period_date IS NOT NULL AND forecast_consensus IS NOT NULL
