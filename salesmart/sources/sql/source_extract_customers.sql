SELECT 'C-' || c_custkey AS customer_id, c_name AS customer_name, c_mktsegment AS segment_code,
    n_name AS country_name, r_name AS region_name
FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
