WITH days AS (
    SELECT p.promotion_id, full_date AS order_date,
        (full_date - start_date + 1)::INTEGER AS day_number, count(order_number) AS line_count,
        {{total: net_sales_amount}} AS net_sales
    FROM dim_promotion_scd1 p
    JOIN dim_date ON full_date BETWEEN start_date AND end_date AND date_key > 0
    LEFT JOIN fact_sales_load f ON f.promotion_id = p.promotion_id AND order_date_key = date_key
    GROUP BY ALL
)
SELECT *, (sum(net_sales) OVER (campaign ORDER BY order_date))::DECIMAL(16,2) AS running_net_sales,
    running_net_sales::DOUBLE / nullif(sum(net_sales) OVER campaign, 0) AS running_share
FROM days WINDOW campaign AS (PARTITION BY promotion_id)
