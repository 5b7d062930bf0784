SELECT _loaded_at::DATE AS load_date, {{date: snapshot_date}} AS snapshot_date,
    coalesce({{text: product_id}}, 'UNKNOWN') AS product_id,
    coalesce({{text: store_id}}, 'UNKNOWN') AS store_id,
    {{integer: quantity_on_hand}} AS quantity_on_hand,
    {{unsigned_integer: quantity_on_order}} AS quantity_on_order,
    {{unsigned_integer: reorder_point}} AS reorder_point,
    {{unsigned_number: unit_cost}} AS unit_cost, _loaded_at, _load_batch_id, _source_row_num
FROM stg_inventory
WHERE {{integer: quantity_on_hand}} >= 0 AND {{date: snapshot_date}} IS NOT NULL
