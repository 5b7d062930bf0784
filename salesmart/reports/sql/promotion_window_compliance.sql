SELECT promotion_id, start_date, end_date,
    count(*) FILTER (order_date < start_date) AS lines_before,
    count(*) FILTER (order_date BETWEEN start_date AND end_date) AS lines_during,
    count(*) FILTER (order_date > end_date) AS lines_after,
    {{total: if(order_date < start_date OR order_date > end_date, discount_amount, 0)}}
        AS discount_outside
FROM sales_detail JOIN dim_promotion_scd1 USING (promotion_id) WHERE order_year > 1900 GROUP BY ALL
