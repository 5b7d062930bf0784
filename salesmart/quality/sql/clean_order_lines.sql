SELECT COLUMNS('^[^_]'), _load_batch_id AS load_batch_id, _source_row_num AS source_row_num
FROM valid_order_lines
