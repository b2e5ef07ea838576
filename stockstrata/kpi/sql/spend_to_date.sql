-- The orders of each supplier and currency from January through each month.
SELECT
    supplier_id, currency_code, period_date,
    sum(ordered) OVER so_far AS order_quantity,
    sum(spent) OVER so_far AS order_value,
    sum(delivered) OVER so_far / nullif(sum(ordered) OVER so_far, 0) AS delivered_share
FROM (
    SELECT
        supplier_id, currency_code,
        as_key_month(date_key) AS period_date,
        sum(order_quantity) AS ordered,
        sum(delivered_quantity) AS delivered,
        sum(net_order_value) AS spent
    FROM fact_purchase_order
    WHERE date_key BETWEEN 20150101 AND 20351231
    GROUP BY 1, 2, 3
)
WINDOW so_far AS (PARTITION BY supplier_id, currency_code, year(period_date) ORDER BY period_date)
