SELECT product_id, product_version, store_id, count(*) AS snapshot_rows,
    {{quotient: sum(quantity_on_hand); count(*); 1}} AS avg_stock
FROM fact_inventory_load GROUP BY ALL
