-- Every issued forecast by target month and month of issue.
SELECT
    as_date_key(target_date) AS date_key,
    as_date_key(snapshot_date) AS snapshot_key,
    matnr, customer_id, product_key, customer_key, forecast_consensus
FROM (SELECT *, material AS matnr, market AS customer_id FROM typed_snapshots)
LEFT JOIN dim_product USING (matnr)
LEFT JOIN (
    SELECT * FROM dim_customer WHERE customer_id IN (SELECT market FROM current_sales)
) USING (customer_id)
