-- Each customer's months in the two mapped planning exports.
WITH mapped AS (
    SELECT
        source,
        arrived_ts,
        record[rules['material']] AS material,
        record[rules['market']] AS market,
        record[rules['period']] AS period,
        if(source = 'planning_history', record[rules['sales_history']], NULL) AS sold,
        if(source = 'planning_outlook', record[rules['consensus_demand']], NULL) AS agreed,
        if(source = 'planning_outlook', record[rules['ibp_forecast']], NULL) AS computed,
        if(source = 'planning_outlook', record[rules['budget_volumes']], NULL) AS budget
    FROM delivered_records
    JOIN (
        SELECT source_table, map(list(business_name), list(source_column)) AS rules
        FROM standing_rules
        GROUP BY source_table
    ) ON source = source_table
    WHERE source IN ('planning_history', 'planning_outlook')
),
latest AS (
    SELECT * FROM mapped
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source, as_material(material), as_code(market), as_month(period)
        ORDER BY arrived_ts DESC, material NULLS FIRST, market NULLS FIRST, period NULLS FIRST,
            sold NULLS FIRST, agreed NULLS FIRST, computed NULLS FIRST, budget NULLS FIRST
    )
)
SELECT
    as_month(period) AS period_date,
    customer_id,
    coalesce(sum(as_number(sold)), 0) AS actual_quantity,
    coalesce(sum(as_number(agreed)), 0) AS forecast_consensus,
    coalesce(sum(as_number(computed)), 0) AS forecast_ibp,
    coalesce(sum(as_number(budget)), 0) AS forecast_budget,
    count(*) - count(matnr) AS unmatched_rows,
    1 - abs(actual_quantity - forecast_consensus) / nullif(actual_quantity, 0) AS fca_consensus,
    1 - abs(actual_quantity - forecast_ibp) / nullif(actual_quantity, 0) AS fca_ibp,
    actual_quantity / nullif(forecast_budget, 0) AS budget_attainment
FROM latest
LEFT JOIN current_materials ON matnr = as_material(material)
LEFT JOIN (
    SELECT DISTINCT as_code(market) AS customer_id FROM latest WHERE source = 'planning_history'
) ON customer_id = as_code(market)
WHERE year(period_date) BETWEEN 2015 AND 2035
GROUP BY 1, 2
