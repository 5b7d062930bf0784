SELECT unnest(['order_date', 'ship_date', 'snapshot_date']) AS role_name,
    [date_key::VARCHAR] AS member FROM dim_date
UNION SELECT 'customer', [customer_id, version_number::VARCHAR] FROM dim_customer_scd2
UNION SELECT 'product', [product_id, version_number::VARCHAR] FROM dim_product_scd2
UNION SELECT 'store', [store_id] FROM dim_store_scd1
UNION SELECT 'promotion', [promotion_id] FROM dim_promotion_scd1
UNION SELECT 'channel', [channel_id] FROM dim_channel_scd1
UNION SELECT 'order_junk', [order_status, payment_method, shipping_priority, is_gift::VARCHAR]
FROM dim_order_junk
UNION SELECT unnest(['customer', 'product']), [id, '1'] FROM reserved_labels
UNION SELECT unnest(['store', 'promotion', 'channel']), [id] FROM reserved_labels
