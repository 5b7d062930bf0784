SELECT r_name AS region_name, year(o_orderdate)::INTEGER AS order_year,
    quarter(o_orderdate)::INTEGER AS order_quarter, count(*) AS line_count,
    sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
WHERE o_orderdate IS NOT NULL GROUP BY ALL
