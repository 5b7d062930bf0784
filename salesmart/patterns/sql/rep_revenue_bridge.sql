WITH weights AS (
    SELECT {{text: order_number}} AS order_number, {{text: rep_id}} AS rep, max(credit_weight) AS w
    FROM order_rep WHERE credit_weight > 0 AND rep IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, w / sum(w) OVER (PARTITION BY order_number) AS share FROM weights
)
SELECT coalesce(rep, 'N/A') AS rep_id, count(DISTINCT order_number) AS order_count,
    {{total: net_sales_amount}} AS touched_net_sales,
    sum(net_sales_amount * coalesce(share, 1)) AS allocated_net_sales
FROM fact_sales_load LEFT JOIN shares USING (order_number) GROUP BY ALL
