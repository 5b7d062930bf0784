SELECT category, product_id, product_name, net_sales FROM product_revenue
QUALIFY net_sales = max(net_sales) OVER (PARTITION BY category)
