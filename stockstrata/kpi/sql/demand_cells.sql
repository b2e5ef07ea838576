-- Sales and plans by month, product and customer within the calendar; unmatched codes are null.
SELECT
    period_date,
    m.matnr,
    m.mtart,
    m.matkl,
    c.customer_id,
    coalesce(sum(actual_qty), 0) AS actual,
    coalesce(sum(consensus_demand), 0) AS consensus,
    coalesce(sum(ibp_forecast), 0) AS ibp,
    coalesce(sum(budget_volumes), 0) AS budget
FROM (SELECT * FROM current_sales UNION ALL BY NAME SELECT * FROM plan_figures)
LEFT JOIN current_materials m ON m.matnr = material
LEFT JOIN (SELECT DISTINCT market AS customer_id FROM current_sales) c ON c.customer_id = market
WHERE year(period_date) BETWEEN 2015 AND 2035
GROUP BY 1, 2, 3, 4, 5
