SELECT order_year_month AS year_month_number, order_year AS year_number,
    order_month AS month_number, order_month_name AS month_name, category, channel_name,
    channel_group, count(DISTINCT order_number) AS order_count, count(*) AS line_count,
    sum(quantity)::BIGINT AS total_quantity, {{total: gross_sales_amount}} AS gross_sales_amount,
    {{total: discount_amount}} AS total_discount_amount,
    {{total: net_sales_amount}} AS net_sales_amount,
    {{total: total_cost_amount}} AS total_cost_amount,
    {{total: gross_profit_amount}} AS gross_profit_amount,
    {{quotient: sum(gross_profit_amount); sum(net_sales_amount); 4}} AS gross_margin_pct
FROM sales_detail GROUP BY ALL
