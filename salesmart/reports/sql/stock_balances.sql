SELECT product_id, store_id, count(*) AS snapshot_rows, sum(quantity_on_hand)::BIGINT AS unit_days,
    {{quotient: sum(quantity_on_hand); count(*); 1}} AS avg_stock,
    max(snapshot_date_key) AS closing_date_key,
    last(quantity_on_hand ORDER BY snapshot_date_key, product_version) AS closing_balance,
    count(*) FILTER (is_stockout) AS stockout_days
FROM fact_inventory_load GROUP BY ALL
