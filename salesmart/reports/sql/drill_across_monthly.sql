SELECT category, year_month, sum(net_sales_amount)::DECIMAL(16,2) AS net_sales,
    {{quotient: sum(quantity_on_hand); count(quantity_on_hand); 1}} AS avg_stock,
    sum(is_stockout::INTEGER)::BIGINT AS stockout_days
FROM (
    SELECT category, order_year_month AS year_month, net_sales_amount FROM sales_detail
    UNION ALL BY NAME
    SELECT category, snapshot_year_month AS year_month, quantity_on_hand, is_stockout
    FROM inventory_detail
) GROUP BY ALL
