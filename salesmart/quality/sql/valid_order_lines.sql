SELECT {{trim: order_number}} AS order_number,
    {{integer: order_line_number}} AS order_line_number,
    {{date: left(trim(ordered_at, ' '), 10)}} AS order_date,
    {{date: shipped_date}} AS shipped_date, {{text: shipped_date}} IS NULL AS shipped_date_blank,
    coalesce({{text: customer_id}}, 'UNKNOWN') AS customer_id,
    coalesce({{text: store_id}}, 'UNKNOWN') AS store_id,
    coalesce({{text: channel_id}}, 'UNKNOWN') AS channel_id,
    coalesce({{text: product_id}}, 'UNKNOWN') AS product_id,
    coalesce({{text: promotion_id}}, '') AS promotion_id,
    {{label: order_status}} AS order_status, {{label: payment_method}} AS payment_method,
    {{label: shipping_priority}} AS shipping_priority, {{yes: is_gift}} AS is_gift,
    {{integer: quantity}} AS quantity, {{number: unit_price}} AS unit_price,
    {{unsigned_number: discount_amount}} AS discount_amount,
    {{unsigned_number: tax_amount}} AS tax_amount,
    _loaded_at::DATE AS load_date, _loaded_at, _load_batch_id, _source_row_num
FROM stg_sales_order_line
WHERE {{integer: quantity}} <> 0 AND order_date IS NOT NULL AND {{number: unit_price}} >= 0
    AND {{text: order_number}} IS NOT NULL AND {{integer: order_line_number}} BETWEEN 1 AND 32767
