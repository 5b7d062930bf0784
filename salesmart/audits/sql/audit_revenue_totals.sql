WITH totals (object_name, row_count, net_sales) AS (
    SELECT 'clean_order_lines', count(*), {{total: quantity * unit_price - discount_amount}}
    FROM clean_order_lines
    UNION ALL SELECT 'fact_sales_load', count(*), {{total: net_sales_amount}} FROM fact_sales_load
    UNION ALL SELECT 'sales_detail', count(*), {{total: net_sales_amount}} FROM sales_detail
    UNION ALL SELECT 'customer_rfm', count(*), {{total: net_sales_amount}} FROM customer_rfm
    UNION ALL SELECT 'sales_monthly_rollup', count(*), {{total: net_sales_amount}}
    FROM sales_monthly_rollup
)
SELECT *, net_sales - (SELECT {{total: net_sales_amount}} FROM fact_sales_load) AS gap_to_fact
FROM totals
