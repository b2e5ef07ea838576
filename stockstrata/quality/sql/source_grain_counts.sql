-- How often each source repeats its grain, and how often the repeats disagree.
WITH raw_rows(source_name, grain, content) AS (
    SELECT
        'mara',
        [as_material(matnr)],
        [ersda, mtart, matkl, meins]
    FROM mara
    UNION ALL
    SELECT
        'marc',
        [as_material(matnr), as_code(werks)],
        [plifz, webaz, eisbe, xchar]
    FROM marc
    UNION ALL
    SELECT
        'mard',
        [as_material(matnr), as_code(werks), as_code(lgort)],
        [tabname, charg, lfgja, lfmon, labst, insme, speme, clabs, cinsm, cspem]
    FROM stock_levels WHERE tabname = 'MARD'
    UNION ALL
    SELECT
        'mchb',
        [as_material(matnr), as_code(werks), as_code(lgort), as_code(charg)],
        [tabname, lfgja, lfmon, labst, insme, speme, clabs, cinsm, cspem]
    FROM stock_levels WHERE tabname = 'MCHB'
    UNION ALL
    SELECT
        'mardh',
        [as_material(matnr), as_code(werks), as_code(lgort), as_int(lfgja)::VARCHAR,
            as_int(lfmon)::VARCHAR],
        [tabname, charg, labst, insme, speme, clabs, cinsm, cspem]
    FROM stock_levels WHERE tabname = 'MARDH'
    UNION ALL
    SELECT
        'mchbh',
        [as_material(matnr), as_code(werks), as_code(lgort), as_code(charg), as_int(lfgja)::VARCHAR,
            as_int(lfmon)::VARCHAR],
        [tabname, labst, insme, speme, clabs, cinsm, cspem]
    FROM stock_levels WHERE tabname = 'MCHBH'
    UNION ALL
    SELECT
        'mbew',
        [as_material(matnr), as_code(bwkey)],
        [tabname, lfgja, lfmon, stprs, verpr, peinh]
    FROM valuation WHERE tabname = 'MBEW'
    UNION ALL
    SELECT
        'mbewh',
        [as_material(matnr), as_code(bwkey), as_int(lfgja)::VARCHAR, as_int(lfmon)::VARCHAR],
        [tabname, stprs, verpr, peinh]
    FROM valuation WHERE tabname = 'MBEWH'
    UNION ALL
    SELECT
        'ekko',
        [as_code(ebeln)],
        [lifnr, waers, aedat]
    FROM ekko
    UNION ALL
    SELECT
        'ekpo',
        [as_code(ebeln), as_code(ebelp)],
        [matnr, werks, lgort, meins, menge, netpr, netwr, aedat, txz01]
    FROM ekpo
    UNION ALL
    SELECT
        'ekbe',
        [as_code(ebeln), as_code(ebelp), as_code(belnr)],
        [bwart, shkzg, budat, menge]
    FROM ekbe
    UNION ALL
    SELECT
        'qals',
        [as_code(prueflos)],
        [matnr, werk, charg, art, losmenge, lmengepr, lmengeist, lmengesch, ersteldat, ktextlos]
    FROM qals
    UNION ALL
    SELECT
        'demand_actual',
        [as_material(material), as_code(market), as_month(period)::VARCHAR],
        [actual_qty, net_actual_qty, actual_revenue]
    FROM demand_actual
    UNION ALL
    SELECT
        'demand_forecast',
        [as_material(material), as_code(market), as_month(period)::VARCHAR],
        [consensus_demand, ibp_forecast, budget_volumes, statistical_forecast, sc_forecast_override,
            forecast_selector, ibp_consensus_forecast, fcst_snapshot_1, fcst_snapshot_2,
            fcst_snapshot_3, fcst_snapshot_4, fcst_snapshot_5, fcst_snapshot_6, fcst_snapshot_7,
            fcst_snapshot_8, fcst_snapshot_9, fcst_snapshot_10, fcst_snapshot_11, fcst_snapshot_12]
    FROM demand_forecast
    UNION ALL
    SELECT
        'demand_forecast_snapshot',
        [as_material(material), as_code(market), as_month(target_period)::VARCHAR,
            as_month(snapshot_period)::VARCHAR],
        [consensus_forecast]
    FROM demand_forecast_snapshot
),
grains AS (
    SELECT source_name, grain, count(*) AS copies, count(DISTINCT content) AS versions
    FROM raw_rows
    GROUP BY source_name, grain
)
SELECT
    source_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(copies) AS grain_count,
    count(*) FILTER (copies > 1) AS repeated_grains,
    count(*) FILTER (versions > 1) AS conflicting_grains,
    count(*) FILTER (list_count(grain) < len(grain)) AS null_grains,
    coalesce(max(copies), 0) AS largest_group
FROM unnest([
    'mara', 'marc', 'mard', 'mchb', 'mardh', 'mchbh', 'mbew', 'mbewh', 'ekko', 'ekpo', 'ekbe',
    'qals', 'demand_actual', 'demand_forecast', 'demand_forecast_snapshot'
]) sources(source_name)
LEFT JOIN grains USING (source_name)
GROUP BY source_name
