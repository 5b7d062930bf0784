SELECT product_id, product_name, category, count(*) FILTER (is_stockout) AS stockout_days,
    {{quotient: sum(quantity_on_hand); count(*); 1}} AS avg_stock_position
FROM inventory_detail GROUP BY ALL
ORDER BY stockout_days DESC, product_id, product_name, category LIMIT 15
