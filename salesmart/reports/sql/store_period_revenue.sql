SELECT store_id, {{total: net_sales_amount}} AS revenue
FROM fact_sales_load WHERE order_date_key // 10000 = 2025 GROUP BY ALL
