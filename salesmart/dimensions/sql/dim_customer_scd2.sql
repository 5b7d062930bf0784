SELECT * EXCLUDE (is_collated) FROM customer_versions WHERE NOT is_collated
