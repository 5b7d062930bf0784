WITH resent AS (
    SELECT order_number, order_line_number, order_date_key FROM sent_lines
    WHERE greatest(load_date, order_date) >= DATE '2025-07-01'
    INTERSECT SELECT order_number, order_line_number, order_date_key FROM sent_lines_at_cutover
)
SELECT table_name, rows_before, rows_after - rows_before AS rows_inserted, rows_updated,
    rows_after, amount_after
FROM (VALUES
    ('dim_store', (SELECT count(*) FROM dim_store_scd1_at_cutover),
        (SELECT count(*) FROM (FROM dim_store_scd1_at_cutover EXCEPT FROM dim_store_scd1)),
        (SELECT count(*) FROM dim_store_scd1), NULL),
    ('dim_customer', (SELECT count(*) FROM dim_customer_scd2_at_cutover),
        (SELECT count(*) FROM (FROM dim_customer_scd2_at_cutover EXCEPT FROM dim_customer_scd2)),
        (SELECT count(*) FROM dim_customer_scd2), NULL),
    ('dim_product', (SELECT count(*) FROM dim_product_scd2_at_cutover),
        (SELECT count(*) FROM (FROM dim_product_scd2_at_cutover EXCEPT FROM dim_product_scd2)),
        (SELECT count(*) FROM dim_product_scd2), NULL),
    ('fact_sales', (SELECT count(*) FROM winning_lines_at_cutover), (SELECT count(*) FROM resent),
        (SELECT count(*) FROM fact_sales_load),
        (SELECT {{total: net_sales_amount}} FROM fact_sales_load)),
    ('fact_inventory_snapshot', 0, 0, (SELECT count(*) FROM fact_inventory_load),
        (SELECT {{total: inventory_value_amount}} FROM fact_inventory_load))
) changes(table_name, rows_before, rows_updated, rows_after, amount_after)
