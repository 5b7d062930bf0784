-- Every valid row with its natural key and its cleaned values, both as text.
WITH inputs (source_object, table_name, natural_key, content, _loaded_at, _load_batch_id,
        _source_row_num) AS (
    SELECT 'stg_store', 'dim_store', store_id, to_json(v), COLUMNS('^_') FROM valid_stores v
    UNION ALL SELECT 'stg_customer', 'dim_customer', customer_id, to_json(v), COLUMNS('^_')
    FROM valid_customers v
    UNION ALL SELECT 'stg_product', 'dim_product', product_id, to_json(v), COLUMNS('^_')
    FROM valid_products v
    UNION ALL SELECT 'stg_sales_order_line', 'fact_sales',
        (order_number, order_line_number, order_date)::VARCHAR, to_json(v), COLUMNS('^_')
    FROM valid_order_lines v
    UNION ALL SELECT 'stg_inventory', 'fact_inventory_snapshot',
        (snapshot_date, product_id, store_id)::VARCHAR, to_json(v), COLUMNS('^_')
    FROM valid_inventory v
)
SELECT source_object, table_name, natural_key, _loaded_at::DATE AS load_date,
    json_merge_patch(content, '{"load_date": null, "_loaded_at": null, "_load_batch_id": null,
        "_source_row_num": null}')::VARCHAR AS content,
    {{latest: source_object, natural_key, load_date}} AS stands
FROM inputs
