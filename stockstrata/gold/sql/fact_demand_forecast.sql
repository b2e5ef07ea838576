-- Monthly plan figures by product and customer.
SELECT
    as_date_key(period_date) AS date_key,
    matnr, customer_id, product_key, customer_key,
    coalesce(consensus_demand, 0) AS forecast_consensus,
    coalesce(ibp_forecast, 0) AS forecast_ibp,
    coalesce(budget_volumes, 0) AS forecast_budget
FROM (SELECT *, material AS matnr, market AS customer_id FROM plan_figures)
LEFT JOIN dim_product USING (matnr)
LEFT JOIN (
    SELECT * FROM dim_customer WHERE customer_id IN (SELECT market FROM current_sales)
) USING (customer_id)
