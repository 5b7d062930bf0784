SELECT order_year, order_month, order_month_name, {{total: net_sales_amount}} AS net_sales
FROM sales_detail GROUP BY ALL
