SELECT is_total, if(is_total, 'ALL', product_id) AS product_id, sum(quantity)::BIGINT AS units_sold,
    {{total: net_sales_amount}} AS net_sales,
    sum(net_sales_amount)::DOUBLE / nullif(sum(quantity), 0) AS avg_selling_price
FROM (SELECT *, unnest([false, true]) AS is_total FROM fact_sales_load) GROUP BY ALL
