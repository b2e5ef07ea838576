-- The scheduled quantity and last due date of each order item, over all schedule records.
SELECT
    as_code(r.ebeln) AS ebeln,
    as_code(r.ebelp) AS ebelp,
    sum(as_number(menge))::DECIMAL(28,4) AS scheduled_qty,
    max(as_day(eindt)) AS next_schedule_date
FROM (
    SELECT
        record['ebeln'] AS ebeln,
        record['ebelp'] AS ebelp,
        record['eindt'] AS eindt,
        record['menge'] AS menge
    FROM delivered_records
    WHERE source = 'eket'
) r
GROUP BY 1, 2
