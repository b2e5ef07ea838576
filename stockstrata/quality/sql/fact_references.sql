-- Every reference of a fact row to a dimension, with its surrogate and its natural key.
SELECT
    table_name,
    dimension,
    MAP {
        'product': product_key, 'customer': customer_key, 'supplier': supplier_key,
        'location': location_key, 'storage': storage_key, 'batch': batch_key,
        'currency': currency_key, 'uom': uom_key
    }[dimension] AS member_key,
    MAP {
        'product': [matnr], 'customer': [customer_id], 'supplier': [supplier_id],
        'location': [plant_code], 'storage': [plant_code, storage_location_code],
        'batch': [matnr, batch_code], 'currency': [currency_code], 'uom': [uom_code]
    }[dimension] AS codes
FROM all_fact_rows
JOIN (SELECT table_name, unnest(dimensions) AS dimension FROM fact_dimensions) USING (table_name)
