SELECT order_number, order_line_number, order_date_key,
    if(shipped_date_blank, 0, {{date_key: shipped_date}}) AS ship_date_key,
    coalesce(c.customer_id, if(l.customer_id = 'N/A', 'N/A', 'UNKNOWN')) AS customer_id,
    coalesce(c.version_number, 1) AS customer_version,
    coalesce(p.product_id, if(l.product_id = 'N/A', 'N/A', 'UNKNOWN')) AS product_id,
    coalesce(p.version_number, 1) AS product_version,
    coalesce(s.store_id, if(l.store_id = 'N/A', 'N/A', 'UNKNOWN')) AS store_id,
    coalesce(r.promotion_id, if(l.promotion_id IN ('N/A', ''), 'N/A', 'UNKNOWN')) AS promotion_id,
    coalesce(h.channel_id, if(l.channel_id = 'N/A', 'N/A', 'UNKNOWN')) AS channel_id,
    coalesce(j.order_status, 'Unknown') AS order_status,
    coalesce(j.payment_method, 'Unknown') AS payment_method,
    coalesce(j.shipping_priority, 'Unknown') AS shipping_priority,
    coalesce(j.is_gift, false) AS is_gift,
    quantity, unit_price, coalesce(p.unit_cost, 0) AS unit_cost, discount_amount, tax_amount,
    (quantity * unit_price)::DECIMAL(14,2) AS gross_sales_amount,
    (quantity * coalesce(p.unit_cost, 0))::DECIMAL(14,2) AS total_cost_amount,
    (gross_sales_amount - discount_amount)::DECIMAL(14,2) AS net_sales_amount,
    (net_sales_amount - total_cost_amount)::DECIMAL(14,2) AS gross_profit_amount
FROM winning_lines l
LEFT JOIN dim_customer_scd2 c
    ON c.customer_id = l.customer_id AND order_date BETWEEN c.valid_from AND c.valid_to
LEFT JOIN dim_product_scd2 p
    ON p.product_id = l.product_id AND order_date BETWEEN p.valid_from AND p.valid_to
LEFT JOIN dim_store_scd1 s USING (store_id)
LEFT JOIN dim_promotion_scd1 r USING (promotion_id)
LEFT JOIN dim_channel_scd1 h USING (channel_id)
LEFT JOIN dim_order_junk j USING (order_status, payment_method, shipping_priority, is_gift)
