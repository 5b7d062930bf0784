SELECT * FROM inventory_detail
WHERE snapshot_date_key > 0 AND NOT list_has_any([product_id, store_id], ['UNKNOWN', 'N/A'])
