SELECT product_id, version_number AS product_version, product_name, category, subcategory, brand
FROM dim_product_scd2
UNION ALL SELECT id, 1, label, label, label, label FROM reserved_labels
