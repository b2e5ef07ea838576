-- The days from inspection lot to usage decision, by plant and month.
SELECT
    werk AS plant_code,
    date_trunc('month', ersteldat)::DATE AS lot_month,
    count(*) AS lot_count,
    count(ud_date) AS decided_lots,
    count(*) FILTER (starts_with(ud_code, 'R')) AS rejected_lots,
    avg(ud_date - ersteldat) AS mean_days,
    median(ud_date - ersteldat) AS median_days,
    max(ud_date - ersteldat)::INTEGER AS max_days
FROM current_lots l
LEFT JOIN standing_decisions d
    ON d.prueflos = l.prueflos AND ud_date BETWEEN ersteldat AND DATE '2025-12-31'
WHERE year(ersteldat) BETWEEN 2015 AND 2035
GROUP BY 1, 2
