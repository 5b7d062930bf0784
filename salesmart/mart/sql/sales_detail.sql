WITH customer_labels AS (
    SELECT customer_id, version_number AS customer_version, customer_name, customer_segment,
        COLUMNS('^(loyalty_tier|city|state_province|country|region)$') AS "customer_\1"
    FROM dim_customer_scd2
    UNION ALL SELECT id, 1, label, label, label, label, label, label, label FROM reserved_labels
), promotion_labels AS (
    SELECT promotion_id, promotion_name, promotion_type, discount_pct AS promotion_discount_pct
    FROM dim_promotion_scd1
    UNION ALL SELECT id, if(id = 'N/A', 'No Promotion', label), label, 0.0 FROM reserved_labels
), channel_labels AS (
    SELECT * FROM dim_channel_scd1 UNION ALL SELECT id, label, label FROM reserved_labels
), order_days (order_date_key, order_date, order_year, order_quarter, order_month,
        order_month_name, order_year_month, order_is_weekend) AS (
    SELECT * EXCLUDE (day_of_month, day_name, prior_year_date_key) FROM dim_date
), ship_days (ship_date_key, ship_date, is_shipped) AS (
    SELECT date_key, if(date_key = 0, NULL, full_date), date_key <> 0 FROM dim_date
)
SELECT * EXCLUDE (order_date_key, ship_date_key, customer_version, product_version, channel_id),
    {{quotient: gross_profit_amount; net_sales_amount; 4}} AS gross_margin_pct
FROM fact_sales_load
NATURAL JOIN customer_labels NATURAL JOIN product_labels NATURAL JOIN store_labels
NATURAL JOIN promotion_labels NATURAL JOIN channel_labels
NATURAL JOIN order_days NATURAL JOIN ship_days
