SELECT channel_id, order_date_key, {{total: net_sales_amount}} AS revenue
FROM fact_sales_load WHERE order_date_key BETWEEN 20250101 AND 20250630 GROUP BY ALL
