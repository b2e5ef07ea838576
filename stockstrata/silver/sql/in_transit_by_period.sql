-- Stock in transit by material, plant and fiscal period.
SELECT
    as_material(r.matnr) AS matnr,
    as_code(r.werks) AS werks,
    as_int(r.lfgja) AS lfgja,
    as_int(r.lfmon) AS lfmon,
    sum(as_number(trame))::DECIMAL(28,4) AS in_transit_qty
FROM (
    SELECT
        record['matnr'] AS matnr,
        record['werks'] AS werks,
        record['lfgja'] AS lfgja,
        record['lfmon'] AS lfmon,
        record['trame'] AS trame
    FROM delivered_records
    WHERE source = 'march'
) r
GROUP BY 1, 2, 3, 4
