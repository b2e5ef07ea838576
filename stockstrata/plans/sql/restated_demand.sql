-- Monthly sales and consensus as known at the start of 2025 and as known now.
WITH sales_then AS (
    SELECT
        (as_material(material), as_code(market), as_month(period)) AS grain,
        as_number(actual_qty) AS actual_then
    FROM demand_actual
    WHERE ingestion_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY grain
        ORDER BY ingestion_ts DESC, material NULLS FIRST, market NULLS FIRST, period NULLS FIRST,
            actual_qty NULLS FIRST
    )
),
plans_then AS (
    SELECT as_month(period) AS period_date, as_number(consensus_demand) AS forecast_then
    FROM demand_forecast
    WHERE ingestion_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_material(material), as_code(market), period_date
        ORDER BY ingestion_ts DESC, material NULLS FIRST, market NULLS FIRST, period NULLS FIRST,
            consensus_demand NULLS FIRST
    )
),
figures AS (
    SELECT
        period_date,
        actual_then,
        actual_qty,
        grain IS NULL AS is_late,
        grain IS NOT NULL AND actual_qty IS DISTINCT FROM actual_then AS is_corrected
    FROM current_sales
    LEFT JOIN sales_then ON grain IS NOT DISTINCT FROM (material, market, period_date)
    UNION ALL BY NAME
    SELECT * FROM plans_then
    UNION ALL BY NAME
    SELECT period_date, consensus_demand FROM plan_figures
)
SELECT
    period_date,
    coalesce(sum(actual_then), 0) AS actual_then,
    coalesce(sum(actual_qty), 0) AS actual_now,
    coalesce(sum(forecast_then), 0) AS forecast_then,
    coalesce(sum(consensus_demand), 0) AS forecast_now,
    count(*) FILTER (is_late) AS late_rows,
    count(*) FILTER (is_corrected) AS corrected_rows
FROM figures
WHERE year(period_date) BETWEEN 2015 AND 2035
GROUP BY period_date
