SELECT *,
    (SELECT count(*) FROM fact_sales_load WHERE order_date_key = date_key) AS lines_ordered,
    (SELECT count(*) FROM fact_sales_load WHERE ship_date_key = date_key) AS lines_shipped
FROM dim_date
