SELECT * FROM sent_lines WHERE greatest(load_date, order_date) < DATE '2025-07-01'
