-- The months of the sales fact, with what the loads from October 2025 on changed in each.
WITH loads AS (
    SELECT
        as_material(r.material) AS material,
        as_code(r.market) AS market,
        as_month(period) AS period_date,
        bool_or(ingestion_ts < TIMESTAMPTZ '2025-10-01 00:00:00+00') AS was_stored,
        bool_or(ingestion_ts >= TIMESTAMPTZ '2025-10-01 00:00:00+00') AS is_merged
    FROM demand_actual r
    GROUP BY 1, 2, 3
)
SELECT
    as_date_key(s.period_date) AS date_key,
    count(*) AS row_count,
    count(*) FILTER (is_merged AND NOT was_stored) AS inserted_rows,
    count(*) FILTER (is_merged AND was_stored) AS replaced_rows,
    bool_or(is_merged) AS rewritten,
    coalesce(sum(actual_qty), 0) AS actual_quantity,
    coalesce(sum(actual_revenue), 0) AS actual_revenue
FROM current_sales s
JOIN loads l
    ON (l.material, l.market, l.period_date)
    IS NOT DISTINCT FROM (s.material, s.market, s.period_date)
GROUP BY 1
