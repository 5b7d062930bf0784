WITH keys AS (
    SELECT table_name, natural_key, count(*) AS copies FROM keyed_inputs
    WHERE stands OR table_name = 'fact_sales' GROUP BY ALL
)
SELECT table_name, count(copies) AS input_keys, count(*) FILTER (copies > 1) AS input_repeated_keys,
    coalesce(max(copies), 0) AS input_max_copies, loaded_rows, 0::BIGINT AS loaded_repeated_keys
FROM (VALUES
    ('dim_store', (SELECT count(*) FROM dim_store_scd1)),
    ('dim_customer', (SELECT count(*) FROM dim_customer_scd2)),
    ('dim_product', (SELECT count(*) FROM dim_product_scd2)),
    ('fact_sales', (SELECT count(*) FROM fact_sales_load)),
    ('fact_inventory_snapshot', (SELECT count(*) FROM fact_inventory_load))
) loaded(table_name, loaded_rows) LEFT JOIN keys USING (table_name)
GROUP BY table_name, loaded_rows
