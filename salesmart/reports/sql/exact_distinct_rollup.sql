SELECT grouping(s.order_year_month, s.category, s.channel_name) AS total_level,
    coalesce(s.order_year_month, 0) AS order_year_month, coalesce(s.category, 'ALL') AS category,
    coalesce(s.channel_name, 'ALL') AS channel_name, count(*) AS line_count,
    count(DISTINCT order_number) AS orders,
    count(DISTINCT customer_id) FILTER (customer_id NOT IN ('UNKNOWN', 'N/A')) AS customers
FROM sales_detail s GROUP BY CUBE (s.order_year_month, s.category, s.channel_name)
