SELECT product_id, product_name, category, sum(quantity)::BIGINT AS units_sold,
    {{total: net_sales_amount}} AS net_sales
FROM sales_detail GROUP BY ALL
