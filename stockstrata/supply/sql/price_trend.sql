-- The mean price of each material, supplier, currency and unit by month, against the one before.
SELECT
    *,
    lag(period_date) OVER series AS previous_month,
    lag(mean_price) OVER series AS previous_price,
    mean_price / lag(mean_price) OVER series - 1 AS price_change
FROM (
    SELECT
        matnr, supplier_id, currency_code, uom_code,
        as_key_month(date_key) AS period_date,
        count(*) AS item_count,
        sum(order_quantity) AS order_quantity,
        sum(net_order_value) AS net_order_value,
        sum(net_order_value) / sum(order_quantity) AS mean_price
    FROM fact_purchase_order
    WHERE matnr || supplier_id || currency_code || uom_code IS NOT NULL
        AND date_key BETWEEN 20150101 AND 20351231 AND order_quantity > 0 AND net_order_value > 0
    GROUP BY 1, 2, 3, 4, 5
)
WINDOW series AS (PARTITION BY matnr, supplier_id, currency_code, uom_code ORDER BY period_date)
