SELECT (SELECT count(*) FROM judged_rows) AS rows_read,
    (SELECT count(*) FROM rejected_rows) AS quarantined_rows, *
FROM star_totals, (
    SELECT {{total: gross_profit_amount}} AS gross_profit,
        {{total: if(NOT is_current, net_sales_amount, 0)}} AS closed_version_sales,
        count(*) FILTER (f.customer_id = 'UNKNOWN') AS unknown_customer_rows,
        count(*) FILTER (product_id = 'UNKNOWN') AS unknown_product_rows,
        count(*) FILTER (store_id = 'UNKNOWN') AS unknown_store_rows,
        count(*) FILTER (promotion_id = 'UNKNOWN') AS unknown_promotion_rows
    FROM fact_sales_load f LEFT JOIN dim_customer_scd2 c
        ON c.customer_id = f.customer_id AND version_number = customer_version
), (
    SELECT count(*) AS inventory_rows, {{total: inventory_value_amount}} AS inventory_value,
        coalesce(sum(clean_rows), 0)::BIGINT AS clean_rows
    FROM fact_inventory_load
)
