SELECT 'warehouse' AS layer, table_name, row_count FROM table_sizes
UNION ALL VALUES
    ('warehouse', 'fact_inventory_snapshot', (SELECT count(*) FROM fact_inventory_load)),
    ('mart', 'vw_dim_order_date', (SELECT count(*) FROM dim_date)),
    ('mart', 'vw_dim_ship_date', (SELECT count(*) FROM dim_date)),
    ('mart', 'vw_customer_current', (SELECT count(*) FROM customer_current)),
    ('mart', 'vw_product_current', (SELECT count(*) FROM product_current)),
    ('mart', 'vw_sales_detail', (SELECT count(*) FROM sales_detail)),
    ('mart', 'vw_inventory_detail', (SELECT count(*) FROM inventory_detail)),
    ('mart', 'mv_sales_monthly', (SELECT count(*) FROM sales_monthly_rollup)),
    ('mart', 'mv_customer_rfm', (SELECT count(*) FROM customer_rfm)),
    ('meta', 'rejected_record', (SELECT count(*) FROM rejected_rows))
