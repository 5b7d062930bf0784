SELECT 'vw_sales_detail' AS view_name, count(*) AS row_count, {{total: net_sales_amount}} AS amount
FROM fact_sales_load
UNION ALL SELECT 'vw_product_current', count(*), {{total: list_price}} FROM product_current
UNION ALL SELECT 'vw_customer_current', count(*), NULL FROM customer_current
UNION ALL SELECT unnest(['vw_dim_order_date', 'vw_dim_ship_date']), count(*), NULL FROM dim_date
