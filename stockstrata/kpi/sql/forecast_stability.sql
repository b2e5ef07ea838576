-- How much the forecasts for each target month moved from issue to issue.
WITH issues AS (
    SELECT
        *,
        lag(forecast_consensus) OVER (
            PARTITION BY material, market, target_date ORDER BY snapshot_date
        ) AS earlier
    FROM current_forecast_issues
    WHERE COLUMNS(*) IS NOT NULL
),
cells AS (
    SELECT
        target_date,
        count(*) FILTER (forecast_consensus <> earlier) AS changes,
        sum(abs(forecast_consensus::DECIMAL(19,4) - earlier)) AS revision,
        sum(abs(earlier)) AS base,
        stddev_samp(forecast_consensus) AS deviation,
        max(forecast_consensus)::DECIMAL(19,4) - min(forecast_consensus) AS spread
    FROM issues
    GROUP BY material, market, target_date
    HAVING count(*) > 1
)
SELECT
    target_date,
    count(*) AS cell_count,
    sum(changes)::BIGINT AS changed_pairs,
    sum(revision) AS revision_qty,
    avg(deviation) AS mean_stddev,
    avg(spread) AS mean_range,
    1 - sum(revision) / nullif(sum(base), 0) AS stability
FROM cells
GROUP BY target_date
