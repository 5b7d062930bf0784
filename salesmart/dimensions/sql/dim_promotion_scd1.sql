SELECT COLUMNS('^[^_]') FROM valid_promotions QUALIFY {{latest: promotion_id}}
