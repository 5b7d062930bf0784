SELECT store_id, store_name, store_type, city AS store_city, region AS store_region
FROM dim_store_scd1
UNION ALL SELECT id, label, label, label, label FROM reserved_labels
