WITH early AS (
    SELECT w.product_id, min(order_date) AS first_order_date, count(*) AS fact_rows,
        {{total: net_sales_amount}} AS net_sales
    FROM fact_sales_load f
    JOIN winning_lines w USING (order_number, order_line_number, order_date_key)
    WHERE f.product_id = 'UNKNOWN' AND w.product_id <> 'UNKNOWN' GROUP BY ALL
)
SELECT early.*, valid_from IS NOT NULL AS is_filled, valid_from AS filled_date,
    coalesce(product_name, 'Unknown') AS product_name, coalesce(category, 'Unknown') AS category,
    coalesce(unit_cost, 0) AS unit_cost
FROM early LEFT JOIN dim_product_scd2 p ON p.product_id = early.product_id AND version_number = 1
