SELECT (row_number() OVER (ORDER BY order_date DESC, order_number DESC, order_line_number DESC))
        ::INTEGER AS recency_rank,
    order_number, order_line_number, order_date, customer_name, product_name, store_name,
    channel_name, net_sales_amount, gross_margin_pct
FROM sales_detail QUALIFY recency_rank <= 5
