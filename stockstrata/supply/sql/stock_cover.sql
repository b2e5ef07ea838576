-- Each stocked material against its sales of the last six months.
SELECT
    matnr, stock_rows, available_stock_qty, total_stock_value,
    coalesce(recent, 0) AS recent_sales_qty,
    last_sale_month,
    if(recent > 0, available_stock_qty / (recent / 6), NULL) AS months_of_cover,
    CASE
        WHEN available_stock_qty <= 0 THEN 'out_of_stock'
        WHEN recent_sales_qty <= 0 THEN 'non_moving'
        WHEN available_stock_qty > 2 * recent THEN 'excess'
        ELSE 'normal'
    END AS status
FROM (
    SELECT
        matnr,
        count(*) AS stock_rows,
        sum(available_stock_qty) AS available_stock_qty,
        coalesce(sum(total_stock_value), 0) AS total_stock_value
    FROM fact_inventory
    WHERE matnr IS NOT NULL
    GROUP BY 1
)
LEFT JOIN (
    SELECT
        material AS matnr,
        sum(actual_qty) FILTER (period_date >= DATE '2025-07-01') AS recent,
        max(period_date) FILTER (actual_qty > 0) AS last_sale_month
    FROM current_sales
    WHERE year(period_date) BETWEEN 2015 AND 2025
    GROUP BY 1
) USING (matnr)
