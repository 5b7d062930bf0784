SELECT *,
    min(load_date) OVER (PARTITION BY order_number, order_line_number, order_date_key)
        AS first_load_date
FROM sent_lines QUALIFY {{latest: order_number, order_line_number, order_date_key}}
