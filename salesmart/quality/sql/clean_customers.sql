SELECT COLUMNS('^[^_]') FROM valid_customers QUALIFY {{latest: load_date, customer_id}}
