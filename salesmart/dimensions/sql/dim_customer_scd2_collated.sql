SELECT * EXCLUDE (is_collated) FROM customer_versions WHERE is_collated
