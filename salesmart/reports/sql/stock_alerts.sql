SELECT snapshot_date, product_id, product_version, product_name, category, store_id, store_name,
    quantity_on_hand, reorder_point, quantity_on_order, is_stockout, is_below_reorder_point
FROM inventory_detail
QUALIFY snapshot_date = max(snapshot_date) OVER () AND (is_stockout OR is_below_reorder_point)
