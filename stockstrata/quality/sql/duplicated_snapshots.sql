-- The forecasts that were loaded more than once.
SELECT
    s.material,
    s.market,
    s.target_date,
    s.snapshot_date,
    count(*) AS row_count,
    count(DISTINCT s.forecast_consensus) AS distinct_values,
    coalesce(sum(s.forecast_consensus), 0) AS total_qty,
    coalesce(max(c.forecast_consensus), 0)::DECIMAL(38,4) AS current_qty,
    total_qty - current_qty AS excess_qty
FROM typed_snapshots s
JOIN current_forecast_issues c
    ON (c.material, c.market, c.target_date, c.snapshot_date)
    IS NOT DISTINCT FROM (s.material, s.market, s.target_date, s.snapshot_date)
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
