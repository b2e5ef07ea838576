-- The eight facts, and the dimensions that each refers to beside the calendar.
SELECT *
FROM (
    VALUES
        ('fact_inventory', ['product', 'location', 'storage', 'batch']),
        ('fact_purchase_order', ['product', 'supplier', 'location', 'storage', 'currency', 'uom']),
        ('fact_demand_actual', ['product', 'customer']),
        ('fact_demand_forecast', ['product', 'customer']),
        ('fact_batch_release_extern', ['product', 'location', 'batch']),
        ('fact_batch_release_internal', ['product', 'location', 'batch']),
        ('fact_inventory_month_end_stock', ['product', 'location', 'storage', 'batch']),
        ('fact_demand_forecast_snapshot', ['product', 'customer'])
) facts(table_name, dimensions)
