WITH days AS (
    SELECT store_id, order_date_key, prior_year_date_key, {{total: net_sales_amount}} AS net_sales
    FROM fact_sales_load JOIN dim_date ON date_key = order_date_key AND date_key > 0 GROUP BY ALL
)
SELECT d.*, p.net_sales AS prior_year_net_sales,
    {{quotient: (d.net_sales - p.net_sales) * 100; p.net_sales; 2}} AS yoy_growth_pct
FROM days d LEFT JOIN days p ON p.store_id = d.store_id AND p.order_date_key = d.prior_year_date_key
