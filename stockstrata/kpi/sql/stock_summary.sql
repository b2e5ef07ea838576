-- Present stock by product and plant, with the product's share of the plant's value.
SELECT
    *,
    total_stock_value / nullif(sum(total_stock_value) OVER (PARTITION BY plant_code), 0)
        AS plant_value_share
FROM (
    SELECT
        if(product_key IS NULL, NULL, f.matnr) AS matnr,
        if(location_key IS NULL, NULL, f.plant_code) AS plant_code,
        count(*) AS stock_rows,
        sum(available_stock_qty) AS available_stock_qty,
        sum(blocked_qty) AS blocked_qty,
        sum(total_stock_qty) AS total_stock_qty,
        sum(total_stock_value) AS total_stock_value
    FROM fact_inventory f
    GROUP BY 1, 2
)
