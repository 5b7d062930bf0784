WITH resolved AS (
    SELECT i.* EXCLUDE (product_id, store_id), {{date_key: snapshot_date}} AS snapshot_date_key,
        coalesce(p.product_id, if(i.product_id = 'N/A', 'N/A', 'UNKNOWN')) AS product_id,
        coalesce(version_number, 1) AS product_version,
        coalesce(s.store_id, if(i.store_id = 'N/A', 'N/A', 'UNKNOWN')) AS store_id
    FROM (
        SELECT * FROM valid_inventory
        QUALIFY {{latest: load_date, snapshot_date, product_id, store_id}}
    ) i
    LEFT JOIN dim_product_scd2 p
        ON p.product_id = i.product_id AND snapshot_date BETWEEN valid_from AND valid_to
    LEFT JOIN dim_store_scd1 s ON s.store_id = i.store_id
)
SELECT snapshot_date_key, product_id, product_version, store_id, quantity_on_hand,
    quantity_on_order, reorder_point,
    (quantity_on_hand * unit_cost)::DECIMAL(14,2) AS inventory_value_amount,
    quantity_on_hand = 0 AS is_stockout,
    count(*) OVER (PARTITION BY snapshot_date_key, product_id, product_version, store_id)
        AS clean_rows
FROM resolved QUALIFY {{latest: snapshot_date_key, product_id, product_version, store_id}}
