SELECT 3 AS attempt, 'SUCCESS' AS batch_status, *,
    (SELECT count(*) FROM fact_inventory_load) AS inventory_rows
FROM star_totals
UNION ALL SELECT unnest([1, 2]), unnest(['SUCCESS', 'FAILED']), *, 0 FROM star_totals_at_cutover
