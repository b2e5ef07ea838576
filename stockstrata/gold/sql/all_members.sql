-- The surrogate keys of the eleven dimensions in one table.
SELECT 'dim_date' AS dimension_name, date_key AS member_key FROM dim_date
UNION ALL SELECT 'dim_product', product_key FROM dim_product
UNION ALL SELECT 'dim_location', location_key FROM dim_location
UNION ALL SELECT 'dim_storage', storage_key FROM dim_storage
UNION ALL SELECT 'dim_supplier', supplier_key FROM dim_supplier
UNION ALL SELECT 'dim_currency', currency_key FROM dim_currency
UNION ALL SELECT 'dim_uom', uom_key FROM dim_uom
UNION ALL SELECT 'dim_batch', batch_key FROM dim_batch
UNION ALL SELECT 'dim_customer', customer_key FROM dim_customer
UNION ALL SELECT 'dim_customer_product', customer_product_key FROM dim_customer_product
UNION ALL SELECT 'dim_location_product', location_product_key FROM dim_location_product
