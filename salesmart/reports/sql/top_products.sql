SELECT (SELECT count(*) + 1 FROM product_revenue WHERE net_sales > p.net_sales)::INTEGER
    AS sales_rank, *
FROM (
    SELECT * FROM product_revenue
    ORDER BY net_sales DESC, product_id, product_name, category LIMIT 10
) p
