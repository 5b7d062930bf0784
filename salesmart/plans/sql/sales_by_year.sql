SELECT if(order_date_key > 0, order_date_key // 10000, 1900) AS order_year, count(*) AS row_count,
    {{total: net_sales_amount}} AS net_sales
FROM fact_sales_load GROUP BY ALL
