SELECT COLUMNS('^[^_]') FROM valid_products QUALIFY {{latest: load_date, product_id}}
