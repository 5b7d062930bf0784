SELECT customer_id, c.customer_name, loyalty_tier, region, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    ((SELECT max(order_date) FROM sales_detail) - max(order_date))::INTEGER AS recency_days,
    count(DISTINCT order_number) AS order_count, {{total: net_sales_amount}} AS net_sales_amount,
    {{quotient: sum(net_sales_amount); order_count; 2}} AS avg_order_value
FROM sales_detail JOIN customer_current c USING (customer_id)
WHERE customer_id NOT IN ('UNKNOWN', 'N/A')
GROUP BY customer_id, c.customer_name, loyalty_tier, region
