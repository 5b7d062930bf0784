SELECT order_year_month AS year_month_number, channel_name, channel_group,
    {{total: net_sales_amount}} AS net_sales, {{total: gross_profit_amount}} AS gross_profit
FROM sales_detail GROUP BY ALL
