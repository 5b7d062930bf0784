SELECT order_number, order_line_number, order_date_key, f.customer_id, customer_version,
    w.product_id, product_version,
    coalesce(category, if(w.product_id = 'N/A', 'Not Applicable', 'Unknown')) AS category,
    p.product_id IS NULL AND w.product_id NOT IN ('UNKNOWN', 'N/A') AS is_placeholder,
    f.store_id, f.promotion_id, f.channel_id, f.quantity, coalesce(p.unit_cost, 0) AS unit_cost,
    net_sales_amount,
    (net_sales_amount - f.quantity * coalesce(p.unit_cost, 0))::DECIMAL(14,2) AS gross_profit_amount
FROM fact_sales_load f
JOIN winning_lines w USING (order_number, order_line_number, order_date_key)
LEFT JOIN dim_product_scd2 p ON p.product_id = w.product_id AND version_number = product_version
