-- Sales rows, and the snapshot rows issued three or six months ahead, within the calendar.
SELECT *
FROM (
    SELECT material, period_date, actual_qty FROM current_sales
    UNION ALL BY NAME
    SELECT
        material,
        target_date AS period_date,
        date_diff('month', snapshot_date, target_date) AS lag_months,
        forecast_consensus
    FROM typed_snapshots
    WHERE lag_months IN (3, 6)
)
WHERE year(period_date) BETWEEN 2015 AND 2035
