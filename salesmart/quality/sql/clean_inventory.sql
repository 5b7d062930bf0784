SELECT COLUMNS('^[^_]') FROM valid_inventory
QUALIFY {{latest: load_date, snapshot_date, product_id, store_id}}
