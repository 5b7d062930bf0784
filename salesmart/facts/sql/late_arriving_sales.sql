WITH due AS (
    SELECT order_number, order_line_number, order_date_key, order_date, first_load_date, (
        SELECT min(day) FROM (SELECT DISTINCT _loaded_at::DATE AS day FROM stg_sales_order_line)
        WHERE day >= order_date
    ) AS due_load_date
    FROM winning_lines WHERE order_date_key > 0
)
SELECT order_number, order_line_number, order_date, due_load_date, first_load_date,
    (first_load_date - due_load_date)::INTEGER AS days_late, f.customer_id, customer_version,
    coalesce(c.version_number, 1) AS current_customer_version, f.product_id, product_version,
    f.unit_cost, coalesce(p.unit_cost, 0) AS current_unit_cost, net_sales_amount
FROM due JOIN fact_sales_load f USING (order_number, order_line_number, order_date_key)
LEFT JOIN dim_customer_scd2 c ON c.customer_id = f.customer_id AND c.is_current
LEFT JOIN dim_product_scd2 p ON p.product_id = f.product_id AND p.is_current
WHERE first_load_date > due_load_date
