-- Month-end stock by material and plant, with every position held through every later month.
WITH held AS (
    SELECT
        matnr,
        plant_code,
        total_stock_qty,
        month_end AS moved_on,
        lead(month_end, 1, DATE '2026-01-31') OVER (
            PARTITION BY tabname, matnr, plant_code, storage_location_code, batch_code
            ORDER BY month_end
        ) AS moves_next
    FROM stock_positions
    WHERE matnr IS NOT NULL AND plant_code IS NOT NULL AND year(month_end) BETWEEN 2015 AND 2025
),
months AS (
    SELECT
        matnr,
        plant_code,
        last_day(moved_on + to_months(age::INTEGER)) AS month_end,
        sum(total_stock_qty) AS stock_qty,
        coalesce(sum(total_stock_qty) FILTER (age > 0), 0) AS carried_qty
    FROM (SELECT *, unnest(range(date_diff('month', moved_on, moves_next))) AS age FROM held)
    GROUP BY 1, 2, 3
)
SELECT m.*, coalesce(in_transit_qty, 0)::DECIMAL(38,4) AS in_transit_qty
FROM months m
LEFT JOIN in_transit_by_period t
    ON t.matnr = m.matnr AND werks = plant_code
    AND lfgja = year(month_end) AND lfmon = month(month_end)
