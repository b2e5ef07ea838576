-- The latest consensus figure of each plan row against its three most recent snapshots.
SELECT
    material,
    market,
    period_date,
    ibp_consensus_forecast,
    ibp_consensus_forecast::DECIMAL(19,4) - snapshots[1] AS fcst_variance_snapshot_1,
    ibp_consensus_forecast::DECIMAL(19,4) - snapshots[2] AS fcst_variance_snapshot_2,
    ibp_consensus_forecast::DECIMAL(19,4) - snapshots[3] AS fcst_variance_snapshot_3,
    100 * fcst_variance_snapshot_1 / nullif(snapshots[1], 0) AS fcst_variance_perc_snapshot_1,
    100 * fcst_variance_snapshot_2 / nullif(snapshots[2], 0) AS fcst_variance_perc_snapshot_2,
    100 * fcst_variance_snapshot_3 / nullif(snapshots[3], 0) AS fcst_variance_perc_snapshot_3
FROM current_plans
