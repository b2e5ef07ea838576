-- The current plan row of each material, market and month, with its snapshots by lag.
SELECT
    as_material(r.material) AS material,
    as_code(r.market) AS market,
    as_month(r.period) AS period_date,
    as_number(r.consensus_demand) AS consensus_demand,
    as_number(r.ibp_forecast) AS ibp_forecast,
    as_number(r.budget_volumes) AS budget_volumes,
    as_number(r.statistical_forecast) AS statistical_forecast,
    as_number(r.ibp_consensus_forecast) AS ibp_consensus_forecast,
    list_transform(
        [
            fcst_snapshot_1, fcst_snapshot_2, fcst_snapshot_3, fcst_snapshot_4, fcst_snapshot_5,
            fcst_snapshot_6, fcst_snapshot_7, fcst_snapshot_8, fcst_snapshot_9, fcst_snapshot_10,
            fcst_snapshot_11, fcst_snapshot_12
        ],
        lambda cell: as_number(cell)
    ) AS snapshots
FROM demand_forecast r
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_material(r.material), as_code(r.market), as_month(r.period)
    ORDER BY ingestion_ts DESC, r.material NULLS FIRST, r.market NULLS FIRST, r.period NULLS FIRST,
        r.consensus_demand NULLS FIRST, r.ibp_forecast NULLS FIRST, r.budget_volumes NULLS FIRST,
        r.statistical_forecast NULLS FIRST, r.sc_forecast_override NULLS FIRST,
        r.forecast_selector NULLS FIRST, r.ibp_consensus_forecast NULLS FIRST,
        r.fcst_snapshot_1 NULLS FIRST, r.fcst_snapshot_2 NULLS FIRST, r.fcst_snapshot_3 NULLS FIRST,
        r.fcst_snapshot_4 NULLS FIRST, r.fcst_snapshot_5 NULLS FIRST, r.fcst_snapshot_6 NULLS FIRST,
        r.fcst_snapshot_7 NULLS FIRST, r.fcst_snapshot_8 NULLS FIRST, r.fcst_snapshot_9 NULLS FIRST,
        r.fcst_snapshot_10 NULLS FIRST, r.fcst_snapshot_11 NULLS FIRST,
        r.fcst_snapshot_12 NULLS FIRST
)
