-- The plan fact, with the unknown member in place of every null key.
SELECT * REPLACE (
    coalesce(product_key, -1) AS product_key, coalesce(customer_key, -1) AS customer_key
)
FROM fact_demand_forecast
