SELECT customer_region, {{total: net_sales_amount}} AS revenue
FROM sales_detail WHERE order_year = 2024 AND order_quarter = 1 GROUP BY ALL
