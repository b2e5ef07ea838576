-- Each material's yearly sales over its average month-end stock, in the months with a balance.
SELECT
    matnr,
    year(month_end)::INTEGER AS year,
    count(*) AS stock_months,
    coalesce(sum(sold), 0) AS actual_quantity,
    avg(stock) AS average_stock_qty,
    if(average_stock_qty > 0, actual_quantity / average_stock_qty, NULL) AS turnover
FROM (SELECT matnr, month_end, sum(stock_qty) AS stock FROM carried_stock_trend GROUP BY 1, 2)
LEFT JOIN (
    SELECT material AS matnr, last_day(period_date) AS month_end, sum(actual_qty) AS sold
    FROM current_sales
    GROUP BY 1, 2
) USING (matnr, month_end)
GROUP BY 1, 2
