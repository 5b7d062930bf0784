SELECT order_year_month, coalesce(strftime(ship_date, '%Y%m')::INTEGER, 0) AS ship_year_month,
    shipping_priority, count(*) AS line_count, {{total: net_sales_amount}} AS net_sales,
    avg(days) AS avg_lag_days, max(days)::INTEGER AS max_lag_days
FROM (
    SELECT *, nullif(ship_date, DATE '1900-01-01') - nullif(order_date, DATE '1900-01-01') AS days
    FROM sales_detail
) GROUP BY ALL
