-- The null and unreadable values of each numeric or date column.
-- Each table gets one filler row, so that an empty one is listed too.
WITH cells AS (
    SELECT 'mara' AS table_name, column_name, raw, ingestion_ts
    FROM (SELECT * FROM mara UNION ALL BY NAME SELECT NULL AS filler)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        ersda
    ))
    UNION ALL
    SELECT 'marc' AS table_name, column_name, raw, ingestion_ts
    FROM (SELECT * FROM marc UNION ALL BY NAME SELECT NULL AS filler)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        plifz, webaz, eisbe
    ))
    UNION ALL
    SELECT 'stock_levels' AS table_name, column_name, raw, ingestion_ts
    FROM (SELECT * FROM stock_levels UNION ALL BY NAME SELECT NULL AS filler)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        lfgja, lfmon, labst, insme, speme, clabs, cinsm, cspem
    ))
    UNION ALL
    SELECT 'valuation' AS table_name, column_name, raw, ingestion_ts
    FROM (SELECT * FROM valuation UNION ALL BY NAME SELECT NULL AS filler)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        lfgja, lfmon, stprs, verpr, peinh
    ))
    UNION ALL
    SELECT 'ekko' AS table_name, column_name, raw, ingestion_ts
    FROM (SELECT * FROM ekko UNION ALL BY NAME SELECT NULL AS filler)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        aedat
    ))
    UNION ALL
    SELECT 'ekpo' AS table_name, column_name, raw, ingestion_ts
    FROM (SELECT * FROM ekpo UNION ALL BY NAME SELECT NULL AS filler)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        menge, netpr, netwr, aedat
    ))
    UNION ALL
    SELECT 'ekbe' AS table_name, column_name, raw, ingestion_ts
    FROM (SELECT * FROM ekbe UNION ALL BY NAME SELECT NULL AS filler)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        budat, menge
    ))
    UNION ALL
    SELECT 'qals' AS table_name, column_name, raw, ingestion_ts
    FROM (SELECT * FROM qals UNION ALL BY NAME SELECT NULL AS filler)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        losmenge, lmengepr, lmengeist, lmengesch, ersteldat
    ))
    UNION ALL
    SELECT 'demand_actual' AS table_name, column_name, raw, ingestion_ts
    FROM (SELECT * FROM demand_actual UNION ALL BY NAME SELECT NULL AS filler)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        period, actual_qty, net_actual_qty, actual_revenue
    ))
    UNION ALL
    SELECT 'demand_forecast' AS table_name, column_name, raw, ingestion_ts
    FROM (SELECT * FROM demand_forecast UNION ALL BY NAME SELECT NULL AS filler)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        period, consensus_demand, ibp_forecast, budget_volumes, statistical_forecast,
        sc_forecast_override, ibp_consensus_forecast, fcst_snapshot_1, fcst_snapshot_2,
        fcst_snapshot_3, fcst_snapshot_4, fcst_snapshot_5, fcst_snapshot_6, fcst_snapshot_7,
        fcst_snapshot_8, fcst_snapshot_9, fcst_snapshot_10, fcst_snapshot_11, fcst_snapshot_12
    ))
    UNION ALL
    SELECT 'demand_forecast_snapshot' AS table_name, column_name, raw, ingestion_ts
    FROM (SELECT * FROM demand_forecast_snapshot UNION ALL BY NAME SELECT NULL AS filler)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        target_period, snapshot_period, consensus_forecast
    ))
),
judged AS (
    SELECT
        *,
        CASE
            WHEN column_name IN ('plifz', 'webaz', 'lfgja', 'lfmon') THEN as_int(raw) IS NULL
            WHEN column_name IN ('ersda', 'aedat', 'budat', 'ersteldat') THEN as_day(raw) IS NULL
            WHEN column_name LIKE '%period' THEN as_month(raw) IS NULL
            ELSE as_number(raw) IS NULL
        END AS is_lost
    FROM cells
)
SELECT
    table_name,
    column_name,
    count(ingestion_ts) AS row_count,
    count(ingestion_ts) - count(raw) AS null_count,
    count(raw) FILTER (is_lost) AS rejected_count,
    min(raw) FILTER (is_lost) AS smallest_rejected
FROM judged
GROUP BY table_name, column_name
