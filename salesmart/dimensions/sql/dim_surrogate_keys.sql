SELECT 'dim_customer' AS dimension_name, customer_id AS natural_id, version_number,
    early.valid_from IS NOT NULL AS in_first_batch
FROM dim_customer_scd2
LEFT JOIN dim_customer_scd2_at_cutover early USING (customer_id, version_number)
UNION ALL
SELECT 'dim_product', product_id, version_number, early.valid_from IS NOT NULL
FROM dim_product_scd2 LEFT JOIN dim_product_scd2_at_cutover early USING (product_id, version_number)
