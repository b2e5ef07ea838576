-- The rows of all four stock sources under shared names.
SELECT
    tabname,
    matnr,
    werks AS plant_code,
    lgort AS storage_location_code,
    if(tabname LIKE 'MARD%', 'NO_BATCH', charg) AS batch_code,
    lfgja,
    lfmon,
    CASE
        WHEN lfgja BETWEEN 1000 AND 9999 AND lfmon BETWEEN 1 AND 12
        THEN last_day(make_date(lfgja, lfmon, 1))
    END AS month_end,
    coalesce(labst, clabs, 0) AS unrestricted_qty,
    coalesce(insme, cinsm, 0) AS quality_qty,
    coalesce(speme, cspem, 0) AS blocked_qty,
    unrestricted_qty::DECIMAL(19,4) + quality_qty AS available_stock_qty,
    available_stock_qty + blocked_qty AS total_stock_qty
FROM (
    SELECT 'MARD' AS tabname, * FROM current_loose_stock
    UNION ALL BY NAME
    SELECT 'MCHB' AS tabname, * FROM current_batch_stock
    UNION ALL BY NAME
    SELECT 'MARDH' AS tabname, * FROM current_loose_stock_history
    UNION ALL BY NAME
    SELECT 'MCHBH' AS tabname, * FROM current_batch_stock_history
)
