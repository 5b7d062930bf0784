-- Customer history twice: with tracked text compared exactly, and without case and accents.
WITH both_ways AS (
    SELECT *, false AS is_collated FROM compared_customers
    UNION ALL
    SELECT * REPLACE ([lower(strip_accents(t)) FOR t IN tracked] AS tracked), true
    FROM compared_customers
), marked AS (
    SELECT *, coalesce(tracked <> lag(tracked) OVER history, true) AS opens,
        first(signup_date) OVER history AS first_signup
    FROM both_ways WINDOW history AS (PARTITION BY is_collated, customer_id ORDER BY load_date)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY is_collated, customer_id ORDER BY load_date)
        ::INTEGER AS version_number
    FROM marked
), versions AS (
    SELECT is_collated, customer_id, version_number,
        arg_max(customer_name, load_date) AS customer_name, arg_max(email, load_date) AS email,
        arg_max(customer_segment, load_date) AS customer_segment,
        arg_min(loyalty_tier, load_date) AS loyalty_tier, arg_min(city, load_date) AS city,
        arg_min(state_province, load_date) AS state_province,
        arg_min(country, load_date) AS country, arg_min(region, load_date) AS region,
        arg_max(postal_code, load_date) AS postal_code, min(first_signup) AS signup_date,
        if(min(load_date) = (SELECT min(_loaded_at)::DATE FROM stg_customer),
            DATE '1900-01-01', min(load_date)) AS valid_from
    FROM numbered GROUP BY is_collated, customer_id, version_number
)
SELECT *, coalesce(lead(valid_from) OVER history - 1, DATE '9999-12-31') AS valid_to,
    lead(valid_from) OVER history IS NULL AS is_current
FROM versions WINDOW history AS (PARTITION BY is_collated, customer_id ORDER BY version_number)
