WITH RECURSIVE people AS (
    SELECT DISTINCT customer_id, lower(email) AS email, customer_name, postal_code
    FROM clean_customers WHERE customer_id NOT IN ('UNKNOWN', 'N/A')
), links (customer_id, other) AS (
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (email)
    WHERE email LIKE '%@%'
    UNION
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (customer_name, postal_code)
    WHERE customer_name <> 'Unknown' AND postal_code <> 'Unknown'
), reached (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM people
    UNION SELECT origin, other FROM reached JOIN links USING (customer_id)
)
SELECT origin AS customer_id, min(customer_id) AS group_id, count(*) AS group_size
FROM reached GROUP BY origin
