-- Each order item's value in the company's currency, against its quantity at standard cost.
WITH rates AS (
    SELECT fcurr, gdatu, ukurs / ffact AS rate
    FROM (
        SELECT
            as_code(r.kurst) AS kurst, as_code(r.fcurr) AS fcurr, as_day(r.gdatu) AS gdatu,
            as_number(r.ukurs) AS ukurs, as_number(r.ffact) AS ffact
        FROM tcurr r
        QUALIFY 1 = row_number() OVER (
            PARTITION BY as_code(r.kurst), as_code(r.fcurr), as_day(r.gdatu)
            ORDER BY ingestion_ts DESC, r.kurst NULLS FIRST, r.fcurr NULLS FIRST,
                r.gdatu NULLS FIRST, r.ukurs NULLS FIRST, r.ffact NULLS FIRST
        )
    )
    WHERE kurst = 'M' AND ukurs > 0 AND ffact > 0
),
sizes AS (
    SELECT matnr, meinh, umrez / umren AS size
    FROM (
        SELECT
            as_material(r.matnr) AS matnr, as_code(r.meinh) AS meinh,
            as_number(r.umrez) AS umrez, as_number(r.umren) AS umren
        FROM marm r
        QUALIFY 1 = row_number() OVER (
            PARTITION BY as_material(r.matnr), as_code(r.meinh)
            ORDER BY ingestion_ts DESC, r.matnr NULLS FIRST, r.meinh NULLS FIRST,
                r.umrez NULLS FIRST, r.umren NULLS FIRST
        )
    )
    WHERE umrez > 0 AND umren > 0
),
priced AS (
    SELECT
        i.ebeln, ebelp, i.matnr, as_code(werks) AS plant_code,
        lifnr AS supplier_id, waers AS currency_code, h.aedat AS order_date,
        if(waers = 'EUR', 1, (
            SELECT arg_max(rate, gdatu) FROM rates WHERE fcurr = waers AND gdatu <= h.aedat
        )) AS exchange_rate,
        menge * if(as_code(i.meins) = as_code(m.meins), 1, size) AS base_quantity,
        (
            SELECT arg_max(stprs / peinh, lfgja * 12 + lfmon) FROM current_price_history p
            WHERE p.matnr = i.matnr AND bwkey = as_code(werks) AND stprs > 0 AND peinh > 0
                AND lfgja BETWEEN 1000 AND 9999 AND lfmon BETWEEN 1 AND 12
                AND lfgja * 12 + lfmon <= year(h.aedat) * 12 + month(h.aedat)
        ) AS standard_cost,
        menge::DOUBLE * netpr AS ordered
    FROM current_order_items i
    LEFT JOIN current_order_headers h ON h.ebeln = i.ebeln
    LEFT JOIN current_materials m ON m.matnr = i.matnr
    LEFT JOIN sizes s ON s.matnr = i.matnr AND meinh = as_code(i.meins)
)
SELECT
    * EXCLUDE ordered,
    ordered * exchange_rate AS order_value,
    base_quantity * standard_cost AS standard_value,
    if(abs(order_value - standard_value) < 0.000001, 0, order_value - standard_value)
        AS price_variance
FROM priced
