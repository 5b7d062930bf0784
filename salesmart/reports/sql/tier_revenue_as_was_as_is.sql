WITH lines AS (
    SELECT customer_loyalty_tier AS loyalty_tier, net_sales_amount AS was, 0 AS now
    FROM sales_detail
    UNION ALL
    SELECT loyalty_tier, 0, net_sales_amount
    FROM sales_detail JOIN customer_current USING (customer_id)
)
SELECT loyalty_tier, {{total: was}} AS net_sales_as_was, {{total: now}} AS net_sales_as_is
FROM lines GROUP BY ALL
