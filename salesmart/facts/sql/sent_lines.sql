SELECT *, {{date_key: order_date}} AS order_date_key FROM valid_order_lines
