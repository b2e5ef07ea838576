-- Every delivered usage decision, typed.
SELECT as_code(lot) AS prueflos, ud_code, as_day(decided_on) AS ud_date
FROM (
    SELECT record['prueflos'] AS lot, record['vcode'] AS ud_code, record['vdatum'] AS decided_on
    FROM delivered_records
    WHERE source = 'qave'
)
