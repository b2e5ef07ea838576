-- The material numbers that blank or over-long raw values are cleaned to.
SELECT
    table_name,
    as_material(raw) AS matnr,
    count(*) FILTER (as_code(raw) = '') AS blank_rows,
    count(*) FILTER (length(as_code(raw)) > 18) AS long_rows,
    count(*) FILTER (length(as_code(raw)) BETWEEN 1 AND 18) AS sound_rows,
    count(DISTINCT as_code(raw)) FILTER (length(as_code(raw)) > 18) AS long_values
FROM (
    SELECT 'mara' AS table_name, matnr AS raw FROM mara
    UNION ALL SELECT 'marc', matnr FROM marc
    UNION ALL SELECT 'stock_levels', matnr FROM stock_levels
    UNION ALL SELECT 'valuation', matnr FROM valuation
    UNION ALL SELECT 'ekpo', matnr FROM ekpo
    UNION ALL SELECT 'qals', matnr FROM qals
    UNION ALL SELECT 'demand_actual', material FROM demand_actual
    UNION ALL SELECT 'demand_forecast', material FROM demand_forecast
    UNION ALL SELECT 'demand_forecast_snapshot', material FROM demand_forecast_snapshot
)
GROUP BY 1, 2
HAVING blank_rows + long_rows > 0
