-- Each product's totals and ratios since January.
SELECT
    matnr,
    period_date,
    sum(sum(actual)) OVER so_far AS actual_ytd,
    sum(sum(consensus)) OVER so_far AS forecast_ytd,
    sum(sum(budget)) OVER so_far AS budget_ytd,
    1 - abs(actual_ytd - forecast_ytd) / nullif(actual_ytd, 0) AS fca_ytd,
    actual_ytd / nullif(budget_ytd, 0) AS attainment_ytd
FROM demand_cells
GROUP BY matnr, period_date
WINDOW so_far AS (PARTITION BY matnr, year(period_date) ORDER BY period_date)
