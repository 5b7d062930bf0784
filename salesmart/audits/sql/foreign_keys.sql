SELECT 'fact_sales' AS fact_name, unnest(['order_date', 'ship_date', 'customer', 'product',
    'store', 'promotion', 'channel', 'order_junk']) AS role_name
UNION ALL SELECT 'fact_inventory_snapshot', unnest(['snapshot_date', 'product', 'store'])
