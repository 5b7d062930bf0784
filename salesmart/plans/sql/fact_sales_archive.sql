SELECT order_year, if(order_year BETWEEN 1901 AND 2023, 'archive', 'live') AS location,
    if(location = 'live', 0, coalesce(earlier.row_count, 0)) AS rows_moved, y.row_count,
    y.net_sales, if(location = 'live', y.row_count, 0) AS view_rows
FROM sales_by_year y LEFT JOIN sales_by_year_at_cutover earlier USING (order_year)
