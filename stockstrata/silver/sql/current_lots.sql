-- The current row of each inspection lot.
SELECT
    as_code(r.prueflos) AS prueflos,
    as_material(r.matnr) AS matnr,
    as_code(r.werk) AS werk,
    as_code(r.charg) AS charg,
    art,
    as_number(r.losmenge) AS losmenge,
    as_number(r.lmengepr) AS lmengepr,
    as_number(r.lmengeist) AS lmengeist,
    as_number(r.lmengesch) AS lmengesch,
    as_day(r.ersteldat) AS ersteldat,
    ktextlos
FROM qals r
QUALIFY 1 = row_number() OVER (
    PARTITION BY as_code(r.prueflos)
    ORDER BY ingestion_ts DESC, r.prueflos NULLS FIRST, r.matnr NULLS FIRST, r.werk NULLS FIRST,
        r.charg NULLS FIRST, r.art NULLS FIRST, r.losmenge NULLS FIRST, r.lmengepr NULLS FIRST,
        r.lmengeist NULLS FIRST, r.lmengesch NULLS FIRST, r.ersteldat NULLS FIRST,
        r.ktextlos NULLS FIRST
)
