SELECT customer_id, customer_name, email, customer_segment AS segment, loyalty_tier, city,
    state_province, country, region, postal_code, signup_date
FROM dim_customer_scd2 WHERE is_current
UNION ALL
SELECT id, label, if(id = 'N/A', 'na', 'unknown') || '@unknown.invalid', label, label, label,
    label, label, label, if(id = 'N/A', id, label), DATE '1900-01-01'
FROM reserved_labels
