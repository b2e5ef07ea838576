-- The current sales row of each material, market and month.
SELECT
    as_material(r.material) AS material,
    as_code(r.market) AS market,
    as_month(r.period) AS period_date,
    as_number(r.actual_qty) AS actual_qty,
    as_number(r.net_actual_qty) AS net_actual_qty,
    as_number(r.actual_revenue) AS actual_revenue
FROM demand_actual r
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_material(r.material), as_code(r.market), as_month(r.period)
    ORDER BY ingestion_ts DESC, r.material NULLS FIRST, r.market NULLS FIRST, r.period NULLS FIRST,
        r.actual_qty NULLS FIRST, r.net_actual_qty NULLS FIRST, r.actual_revenue NULLS FIRST
)
