WITH moves AS (
    SELECT *, [city, state_province, country, region] AS address,
        address <> lag(address) OVER (PARTITION BY customer_id ORDER BY version_number) AS moved
    FROM dim_customer_scd2
), versions AS (
    SELECT customer_id, version_number AS customer_version, loyalty_tier, customer_segment,
        1 + count(*) FILTER (moved) OVER (PARTITION BY customer_id ORDER BY version_number) AS n
    FROM moves
    UNION ALL SELECT id, 1, label, label, 1 FROM reserved_labels
)
SELECT order_number, order_line_number, order_date_key, customer_id, n::INTEGER AS address_version,
    loyalty_tier, customer_segment, net_sales_amount
FROM fact_sales_load JOIN versions USING (customer_id, customer_version)
