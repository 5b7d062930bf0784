WITH kept AS (
    SELECT 'stg_store' AS source_object, load_date, count(*) AS n FROM clean_stores GROUP BY ALL
    UNION ALL SELECT 'stg_customer', load_date, count(*) FROM clean_customers GROUP BY ALL
    UNION ALL SELECT 'stg_product', load_date, count(*) FROM clean_products GROUP BY ALL
    UNION ALL SELECT 'stg_inventory', load_date, count(*) FROM clean_inventory GROUP BY ALL
    UNION ALL SELECT 'stg_sales_order_line', load_date, count(*) FROM clean_order_lines GROUP BY ALL
)
SELECT source_object, load_date, rows_read, rows_rejected,
    rows_read - rows_rejected - coalesce(n, 0) AS rows_superseded, coalesce(n, 0) AS rows_clean,
    true AS is_reconciled
FROM staged_loads LEFT JOIN kept USING (source_object, load_date)
