WITH mentions AS (
    SELECT _loaded_at::DATE AS load_date, unnest(['product', 'customer', 'promotion']) AS kind,
        unnest([{{text: product_id}}, {{text: customer_id}}, {{text: promotion_id}}]) AS id
    FROM stg_sales_order_line
), masters (kind, id, day, is_valid) AS (
    SELECT 'product', {{text: product_id}}, _loaded_at::DATE, false FROM stg_product
    UNION SELECT 'customer', {{text: customer_id}}, _loaded_at::DATE, false FROM stg_customer
    UNION SELECT 'promotion', {{text: promotion_id}}, _loaded_at::DATE, false FROM ref_promotion
    UNION SELECT 'product', product_id, load_date, true FROM valid_products
    UNION SELECT 'customer', customer_id, load_date, true FROM valid_customers
    UNION SELECT 'promotion', promotion_id, _loaded_at::DATE, true FROM valid_promotions
), tested AS (
    SELECT *, id IS NOT NULL OR kind <> 'promotion' AS counts, (
        SELECT bool_or(is_valid) FROM masters m
        WHERE m.kind = l.kind AND m.id = l.id AND m.day <= l.load_date
    ) AS found_valid
    FROM mentions l
)
SELECT load_date, 'orderline_' || kind || '_resolvable' AS rule_name, 'REFERENTIAL' AS rule_type,
    'WARN' AS severity, count(*) AS records_checked,
    count(*) FILTER (counts AND found_valid IS NULL) AS records_failed,
    count(*) FILTER (counts AND found_valid IS NOT TRUE) AS records_failed_clean,
    records_failed = 0 AS is_passed
FROM tested GROUP BY load_date, kind
