-- The accuracy of last month's sales and of the three forecasts, on the cells that have them all.
SELECT
    year(s.period_date)::INTEGER AS year,
    matkl,
    count(*) AS cell_count,
    1 - sum(abs(s.actual_qty - b.actual_qty)) / nullif(sum(s.actual_qty), 0) AS accuracy_naive,
    1 - sum(abs(s.actual_qty - statistical_forecast)) / nullif(sum(s.actual_qty), 0)
        AS accuracy_statistical,
    1 - sum(abs(s.actual_qty - ibp_forecast)) / nullif(sum(s.actual_qty), 0) AS accuracy_ibp,
    1 - sum(abs(s.actual_qty - consensus_demand)) / nullif(sum(s.actual_qty), 0)
        AS accuracy_consensus,
    accuracy_statistical - accuracy_naive AS added_by_statistical,
    accuracy_ibp - accuracy_statistical AS added_by_ibp,
    accuracy_consensus - accuracy_ibp AS added_by_consensus
FROM current_sales s
JOIN current_sales b
    ON b.material = s.material AND b.market = s.market
    AND b.period_date + INTERVAL 1 MONTH = s.period_date
JOIN current_plans p
    ON p.material = s.material AND p.market = s.market AND p.period_date = s.period_date
LEFT JOIN current_materials ON matnr = s.material
WHERE year(b.period_date) >= 2015 AND year(s.period_date) <= 2035
    AND s.actual_qty IS NOT NULL AND b.actual_qty IS NOT NULL AND statistical_forecast IS NOT NULL
    AND ibp_forecast IS NOT NULL AND consensus_demand IS NOT NULL
GROUP BY 1, 2
