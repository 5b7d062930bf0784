SELECT 'fact_sales' AS table_name, count(*) AS row_count,
    {{total: net_sales_amount}} AS net_sales, {{total: gross_profit_amount}} AS gross_profit
FROM fact_sales_load
UNION ALL BY NAME SELECT * FROM (VALUES
    ('dim_date', (SELECT count(*) FROM dim_date)),
    ('dim_order_junk', (SELECT count(*) FROM dim_order_junk)),
    ('dim_store', (SELECT count(*) + 2 FROM dim_store_scd1)),
    ('dim_promotion', (SELECT count(*) + 2 FROM dim_promotion_scd1)),
    ('dim_channel', (SELECT count(*) + 2 FROM dim_channel_scd1)),
    ('dim_customer', (SELECT count(*) + 2 FROM dim_customer_scd2)),
    ('dim_product', (SELECT count(*) + 2 FROM dim_product_scd2))
) sizes(table_name, row_count)
