WITH fixes AS (
    SELECT load_batch_id, source_row_num, map(list(column_name), list([new_value])) AS fix
    FROM (
        SELECT * FROM reject_correction
        WHERE column_name IN ('order_number', 'order_line_number', 'ordered_at', 'shipped_date',
            'customer_id', 'store_id', 'channel_id', 'product_id', 'promotion_id', 'order_status',
            'payment_method', 'shipping_priority', 'is_gift', 'quantity', 'unit_price',
            'discount_amount', 'tax_amount')
        QUALIFY correction_id
            = max(correction_id) OVER (PARTITION BY load_batch_id, source_row_num, column_name)
    ) GROUP BY ALL
), patched AS (
    SELECT DISTINCT q.load_batch_id, q.source_row_num, reject_rule AS first_rule,
        coalesce(cardinality(fix), 0)::INTEGER AS columns_corrected,
        {{text: coalesce(fix['order_number'], [order_number])[1]}} AS number,
        {{integer: coalesce(fix['order_line_number'], [order_line_number])[1]}} AS line,
        {{date: left(trim(coalesce(fix['ordered_at'], [ordered_at])[1], ' '), 10)}} AS day,
        {{integer: coalesce(fix['quantity'], [quantity])[1]}} AS units,
        {{number: coalesce(fix['unit_price'], [unit_price])[1]}} AS price,
        {{unsigned_number: coalesce(fix['discount_amount'], [discount_amount])[1]}} AS discount
    FROM quarantine_fact_rows q
    JOIN stg_sales_order_line ON _load_batch_id = load_batch_id AND _source_row_num = source_row_num
    LEFT JOIN fixes USING (load_batch_id, source_row_num)
    WHERE source_object = 'stg_sales_order_line'
)
SELECT load_batch_id, source_row_num, first_rule, columns_corrected,
    'orderline_' || CASE WHEN units IS NULL THEN 'quantity_numeric'
        WHEN units = 0 THEN 'quantity_non_zero' WHEN day IS NULL THEN 'ordered_at_parseable'
        WHEN price IS NULL THEN 'unit_price_numeric' WHEN price < 0 THEN 'unit_price_non_negative'
        WHEN number IS NULL THEN 'order_number_not_null'
        WHEN coalesce(line, 0) NOT BETWEEN 1 AND 32767 THEN 'line_number_positive'
    END AS reject_rule,
    if(reject_rule IS NULL, number, NULL) AS order_number,
    if(reject_rule IS NULL, line, NULL) AS order_line_number,
    if(reject_rule IS NULL, day, NULL) AS order_date,
    if(reject_rule IS NULL, units, NULL) AS quantity,
    if(reject_rule IS NULL, price, NULL) AS unit_price,
    (quantity * unit_price - discount)::DECIMAL(14,2) AS net_sales_amount
FROM patched
