SELECT 1 AS refresh_number, * FROM rollup_totals_at_cutover UNION ALL SELECT 2, * FROM rollup_totals
