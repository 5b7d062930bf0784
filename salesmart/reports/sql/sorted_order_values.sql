SELECT order_year, channel_name, list(value ORDER BY value) AS order_values
FROM (
    SELECT order_year, channel_name, order_number, sum(net_sales_amount) AS value
    FROM sales_detail GROUP BY ALL
) GROUP BY ALL
