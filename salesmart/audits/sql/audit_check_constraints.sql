WITH tests (constraint_name, is_broken, loaded_rows) AS (
    SELECT 'ck_dim_product_amounts', {{number: unit_cost}} < 0 OR {{number: list_price}} < 0,
        (SELECT count(*) FROM dim_product_scd2)
    FROM stg_product
    UNION ALL
    SELECT 'ck_dim_store_square_feet', {{integer: square_feet}} < 0,
        (SELECT count(*) FROM dim_store_scd1)
    FROM stg_store
    UNION ALL
    SELECT 'ck_dim_promotion_' || unnest(['window', 'pct']),
        unnest([end_date < start_date, discount_pct NOT BETWEEN 0 AND 1]),
        (SELECT count(*) FROM dim_promotion_scd1)
    FROM ref_promotion
    UNION ALL
    SELECT 'ck_fact_sales_' || unnest(['quantity', 'amounts', 'line_number']),
        unnest([{{integer: quantity}} = 0,
            {{number: unit_price}} < 0 OR {{number: discount_amount}} < 0
                OR {{number: tax_amount}} < 0,
            {{integer: order_line_number}} < 1]),
        (SELECT count(*) FROM fact_sales_load)
    FROM stg_sales_order_line
    UNION ALL
    SELECT 'ck_fact_inventory_' || unnest(['quantities', 'value']),
        unnest([{{integer: quantity_on_hand}} < 0 OR {{integer: quantity_on_order}} < 0
                OR {{integer: reorder_point}} < 0,
            sign({{integer: quantity_on_hand}}) * sign({{number: unit_cost}}) < 0]),
        (SELECT count(*) FROM fact_inventory_load)
    FROM stg_inventory
), counted AS (
    SELECT constraint_name, count(loaded_rows) AS staged_rows,
        count(*) FILTER (is_broken) AS staged_violations,
        coalesce(min(loaded_rows), 0) AS loaded_rows, 0::BIGINT AS loaded_violations
    FROM unnest(['ck_dim_product_amounts', 'ck_dim_store_square_feet', 'ck_dim_promotion_window',
        'ck_dim_promotion_pct', 'ck_fact_sales_quantity', 'ck_fact_sales_amounts',
        'ck_fact_sales_line_number', 'ck_fact_inventory_quantities', 'ck_fact_inventory_value'
    ]) names(constraint_name) LEFT JOIN tests USING (constraint_name)
    GROUP BY constraint_name
)
SELECT * FROM counted
UNION ALL SELECT 'ALL', sum(COLUMNS(* EXCLUDE (constraint_name)))::BIGINT FROM counted
