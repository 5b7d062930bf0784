SELECT * EXCLUDE (version_number, valid_from, valid_to, is_current)
FROM dim_product_scd2 WHERE is_current
UNION ALL SELECT id, label, label, label, label, 0, 0, false FROM reserved_labels
