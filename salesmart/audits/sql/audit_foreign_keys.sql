WITH pointers AS (
    SELECT 'fact_sales' AS fact_name, role_name, member FROM sales_pointers
    UNION ALL
    SELECT 'fact_inventory_snapshot', unnest(['snapshot_date', 'product', 'store']),
        unnest([[snapshot_date_key::VARCHAR], [product_id, product_version::VARCHAR], [store_id]])
    FROM fact_inventory_load
)
SELECT fact_name, role_name, count(p.member) AS fact_rows,
    count(p.member) - count(fresh.member) AS orphan_rows,
    count(p.member) - count(stale.member) AS orphan_rows_if_stale
FROM foreign_keys LEFT JOIN pointers p USING (fact_name, role_name)
LEFT JOIN dimension_members fresh USING (role_name, member)
LEFT JOIN dimension_members_at_cutover stale USING (role_name, member)
GROUP BY ALL
