SELECT category, year_month_number AS order_year_month, {{total: net_sales_amount}} AS net_sales,
    count(quantity_on_hand) AS matched_lines,
    {{quotient: sum(quantity_on_hand); count(quantity_on_hand); 1}} AS avg_stock,
    sum(is_stockout::INTEGER)::BIGINT AS stockout_days
FROM fact_sales_load NATURAL JOIN product_labels
NATURAL LEFT JOIN (SELECT *, snapshot_date_key AS order_date_key FROM fact_inventory_load)
JOIN dim_date ON date_key = order_date_key
GROUP BY ALL
