SELECT (SELECT count(*) FROM dim_customer_scd2) AS customer_versions,
    (SELECT count(*) FROM dim_product_scd2) AS product_versions, count(*) AS sales_rows,
    {{total: net_sales_amount}} AS net_sales
FROM fact_sales_load
