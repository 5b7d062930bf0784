WITH stores AS (
    SELECT store_id, store_name, store_type, store_region, {{total: net_sales_amount}} AS net_sales
    FROM sales_detail GROUP BY ALL
)
SELECT (SELECT count(*) + 1 FROM stores WHERE net_sales > s.net_sales)::INTEGER AS store_rank, s.*,
    {{quotient: company; n; 2}} AS company_avg_net_sales,
    {{quotient: (net_sales * n - company) * 100; company; 2}} AS pct_vs_company_avg
FROM stores s, (SELECT sum(net_sales) AS company, count(*) AS n FROM stores)
