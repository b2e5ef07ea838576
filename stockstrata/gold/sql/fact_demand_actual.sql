-- Monthly sales by product and customer.
SELECT
    as_date_key(period_date) AS date_key,
    matnr, customer_id, product_key, customer_key,
    coalesce(actual_qty, 0) AS actual_quantity,
    coalesce(net_actual_qty, 0) AS net_actual_quantity,
    coalesce(actual_revenue, 0) AS actual_revenue
FROM (SELECT *, material AS matnr, market AS customer_id FROM current_sales)
LEFT JOIN dim_product USING (matnr)
LEFT JOIN dim_customer USING (customer_id)
