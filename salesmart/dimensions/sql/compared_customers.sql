SELECT *, [loyalty_tier, city, state_province, country, region] AS tracked
FROM clean_customers WHERE customer_id NOT IN ('UNKNOWN', 'N/A')
