SELECT 'SO-' || l_orderkey AS order_number, l_linenumber::VARCHAR AS order_line_number,
    strftime(o_orderdate, '%Y-%m-%d %H:%M:%S') AS ordered_at,
    strftime(l_shipdate, '%Y-%m-%d') AS shipped_date, 'C-' || o_custkey AS customer_id,
    'S-' || l_suppkey AS store_id, 'P-' || l_partkey AS product_id, o_orderstatus AS order_status,
    o_orderpriority AS shipping_priority, l_quantity AS quantity,
    l_extendedprice / nullif(l_quantity, 0) AS unit_price,
    l_extendedprice * l_discount AS discount_amount,
    l_extendedprice * (1 - l_discount) * l_tax AS tax_amount
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
