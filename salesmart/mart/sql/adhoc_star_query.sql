SELECT order_year, category, channel_group, loyalty_tier AS current_customer_loyalty_tier,
    count(DISTINCT order_number) AS order_count, sum(quantity)::BIGINT AS units_sold,
    {{total: net_sales_amount}} AS net_sales,
    {{quotient: sum(gross_profit_amount); net_sales; 4}} AS gross_margin_pct,
    {{quotient: net_sales; order_count; 2}} AS avg_order_value
FROM sales_detail JOIN customer_current USING (customer_id)
GROUP BY order_year, category, channel_group, loyalty_tier
