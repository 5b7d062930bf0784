SELECT * FROM table_sizes_at_cutover UNION ALL VALUES ('fact_inventory_snapshot', 0, NULL, NULL)
