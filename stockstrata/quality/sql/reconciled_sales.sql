-- The raw sales rows of each month, split into those dropped and those in the fact.
WITH bronze AS (
    SELECT
        as_date_key(period_date) AS date_key,
        count(*) AS bronze_rows,
        coalesce(sum(as_number(actual_qty)), 0) AS bronze_qty
    FROM (SELECT *, as_month(period) AS period_date FROM demand_actual)
    GROUP BY 1
)
SELECT
    b.date_key,
    bronze_rows,
    bronze_rows - count(*) AS dropped_rows,
    count(*) AS gold_rows,
    count(*) FILTER (actual_quantity < 0) AS negative_rows,
    bronze_qty,
    bronze_qty - sum(actual_quantity) AS dropped_qty,
    sum(actual_quantity) AS gold_qty,
    sum(actual_revenue) AS gold_revenue
FROM bronze b
JOIN fact_demand_actual f ON f.date_key IS NOT DISTINCT FROM b.date_key
GROUP BY b.date_key, bronze_rows, bronze_qty
