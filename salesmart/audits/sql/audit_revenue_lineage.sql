SELECT year_month_number AS order_year_month, load_date, _load_batch_id AS load_batch_id,
    count(*) AS line_count, {{total: quantity * unit_price - discount_amount}} AS net_sales
FROM winning_lines JOIN dim_date ON date_key = order_date_key GROUP BY ALL
