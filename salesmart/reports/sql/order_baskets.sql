SELECT DISTINCT order_number, product_id FROM fact_sales_load
WHERE quantity > 0 AND product_id NOT IN ('UNKNOWN', 'N/A')
