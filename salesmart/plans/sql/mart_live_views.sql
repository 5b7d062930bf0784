SELECT 1 AS stage, * FROM view_totals_at_cutover
UNION ALL SELECT 1, 'vw_inventory_detail', 0, 0
UNION ALL SELECT unnest([2, 3]), * FROM view_totals
UNION ALL SELECT unnest([2, 3]), 'vw_inventory_detail', count(*), {{total: inventory_value_amount}}
FROM fact_inventory_load
