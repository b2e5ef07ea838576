-- The rows that go into and come out of each core silver table.
SELECT
    'mara' AS table_name,
    (SELECT count(*) FROM mara) AS source_rows,
    (SELECT count(*) FROM current_materials) AS row_count
UNION ALL
SELECT
    'marc',
    (SELECT count(*) FROM marc),
    (SELECT count(*) FROM current_plant_settings)
UNION ALL
SELECT
    'mard',
    (SELECT count(*) FROM stock_levels WHERE tabname = 'MARD'),
    (SELECT count(*) FROM current_loose_stock)
UNION ALL
SELECT
    'mchb',
    (SELECT count(*) FROM stock_levels WHERE tabname = 'MCHB'),
    (SELECT count(*) FROM current_batch_stock)
UNION ALL
SELECT
    'mardh',
    (SELECT count(*) FROM stock_levels WHERE tabname = 'MARDH'),
    (SELECT count(*) FROM current_loose_stock_history)
UNION ALL
SELECT
    'mchbh',
    (SELECT count(*) FROM stock_levels WHERE tabname = 'MCHBH'),
    (SELECT count(*) FROM current_batch_stock_history)
UNION ALL
SELECT
    'mbew',
    (SELECT count(*) FROM valuation WHERE tabname = 'MBEW'),
    (SELECT count(*) FROM current_prices)
UNION ALL
SELECT
    'mbewh',
    (SELECT count(*) FROM valuation WHERE tabname = 'MBEWH'),
    (SELECT count(*) FROM current_price_history)
UNION ALL
SELECT
    'ekko',
    (SELECT count(*) FROM ekko),
    (SELECT count(*) FROM current_order_headers)
UNION ALL
SELECT
    'ekpo',
    (SELECT count(*) FROM ekpo),
    (SELECT count(*) FROM current_order_items)
UNION ALL
SELECT
    'qals',
    (SELECT count(*) FROM qals),
    (SELECT count(*) FROM current_lots)
UNION ALL
SELECT
    'demand_actual',
    (SELECT count(*) FROM demand_actual),
    (SELECT count(*) FROM current_sales)
UNION ALL
SELECT
    'demand_forecast',
    (SELECT count(*) FROM demand_forecast),
    (SELECT count(*) FROM current_plans)
UNION ALL
SELECT
    'demand_forecast_snapshot',
    (SELECT count(*) FROM demand_forecast_snapshot),
    (SELECT count(*) FROM typed_snapshots)
UNION ALL
SELECT
    'ekbe_agg',
    (SELECT count(*) FROM ekbe),
    (SELECT count(*) FROM delivered_by_item)
UNION ALL
SELECT
    'march_agg',
    (SELECT count(*) FROM delivered_records WHERE source = 'march'),
    (SELECT count(*) FROM in_transit_by_period)
UNION ALL
SELECT
    'eket_agg',
    (SELECT count(*) FROM delivered_records WHERE source = 'eket'),
    (SELECT count(*) FROM schedule_by_item)
UNION ALL
SELECT
    'qave_agg',
    (SELECT count(*) FROM delivered_records WHERE source = 'qave'),
    (SELECT count(*) FROM decisions_by_lot)
