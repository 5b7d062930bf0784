SELECT net_sales_amount,
    unnest(['order_date', 'ship_date', 'customer', 'product', 'store', 'promotion', 'channel',
        'order_junk']) AS role_name,
    unnest([[order_date_key::VARCHAR], [ship_date_key::VARCHAR],
        [customer_id, customer_version::VARCHAR], [product_id, product_version::VARCHAR],
        [store_id], [promotion_id], [channel_id],
        [order_status, payment_method, shipping_priority, is_gift::VARCHAR]]) AS member
FROM fact_sales_load
