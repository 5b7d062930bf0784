WITH RECURSIVE held (order_number, items) AS (
    SELECT order_number, [product_id] FROM order_baskets
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 20
    UNION ALL
    SELECT order_number, list_append(items, product_id)
    FROM held JOIN order_baskets USING (order_number)
    WHERE product_id > items[-1] AND len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= 20
)
SELECT items[1] AS product_1, items[2] AS product_2, coalesce(items[3], '') AS product_3,
    coalesce(items[4], '') AS product_4, len(items)::INTEGER AS set_size, count(*) AS order_count,
    count(*) / (SELECT count(DISTINCT order_number) FROM order_baskets) AS support
FROM held WHERE len(items) > 1 GROUP BY items
