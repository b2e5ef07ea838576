-- The current row of each issued forecast.
SELECT
    as_material(r.material) AS material,
    as_code(r.market) AS market,
    as_month(r.target_period) AS target_date,
    as_month(r.snapshot_period) AS snapshot_date,
    as_number(r.consensus_forecast) AS forecast_consensus
FROM demand_forecast_snapshot r
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_material(r.material), as_code(r.market), as_month(r.target_period),
        as_month(r.snapshot_period)
    ORDER BY ingestion_ts DESC, r.material NULLS FIRST, r.market NULLS FIRST,
        r.target_period NULLS FIRST, r.snapshot_period NULLS FIRST, r.consensus_forecast NULLS FIRST
)
