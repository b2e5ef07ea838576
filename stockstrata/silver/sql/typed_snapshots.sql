-- Every forecast snapshot row, typed.
SELECT
    as_material(material) AS material,
    as_code(market) AS market,
    as_month(target_period) AS target_date,
    as_month(snapshot_period) AS snapshot_date,
    as_number(consensus_forecast) AS forecast_consensus
FROM demand_forecast_snapshot
