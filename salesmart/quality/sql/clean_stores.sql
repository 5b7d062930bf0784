SELECT COLUMNS('^[^_]') FROM valid_stores QUALIFY {{latest: load_date, store_id}}
