-- Sales and revenue by quarter and material type.
SELECT
    year(period_date)::INTEGER AS year,
    quarter(period_date)::INTEGER AS quarter,
    mtart,
    coalesce(sum(actual_qty), 0) AS total_sales_history,
    coalesce(sum(net_actual_qty), 0) AS net_sales,
    coalesce(sum(actual_revenue), 0) AS revenue
FROM current_sales
LEFT JOIN current_materials ON matnr = material
WHERE year BETWEEN 2015 AND 2035
GROUP BY 1, 2, 3
