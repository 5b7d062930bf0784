SELECT 'mv_sales_monthly' AS mv_name, count(*) AS row_count,
    coalesce(sum(order_count), 0)::BIGINT AS order_count,
    {{total: net_sales_amount}} AS net_sales_amount
FROM sales_monthly_rollup
UNION ALL
SELECT 'mv_customer_rfm', count(*), coalesce(sum(order_count), 0)::BIGINT,
    {{total: net_sales_amount}}
FROM customer_rfm
