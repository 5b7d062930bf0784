SELECT customer_id, customer_name, loyalty_tier, region, order_count, net_sales_amount,
    avg_order_value, recency_days, row_number() OVER worth AS value_position,
    (ntile(4) OVER worth)::INTEGER AS value_quartile, value_position <= 10 AS is_top_ten
FROM customer_rfm WINDOW worth AS (ORDER BY net_sales_amount DESC, customer_id)
