SELECT c.customer_id, version_number, loyalty_tier, city, valid_from, valid_to, is_current,
    count(order_number) AS fact_rows, count(DISTINCT order_number) AS order_count,
    {{total: net_sales_amount}} AS net_sales, min(day) AS first_order, max(day) AS last_order
FROM dim_customer_scd2 c LEFT JOIN (
    SELECT *, try_strptime(order_date_key::VARCHAR, '%Y%m%d')::DATE AS day FROM fact_sales_load
) f ON f.customer_id = c.customer_id AND customer_version = version_number
GROUP BY ALL
