WITH keys AS (
    SELECT order_number, order_line_number, order_date_key,
        order_date_key BETWEEN 20250101 AND 20250630 AS is_sent,
        arg_max(net, arrival) FILTER (load_date < DATE '2025-07-01') AS net_before,
        if(is_sent, arg_max(net, arrival), net_before) AS net_after
    FROM (
        SELECT *, quantity * unit_price - discount_amount AS net,
            (_loaded_at, _load_batch_id, _source_row_num) AS arrival
        FROM sent_lines
    ) GROUP BY order_number, order_line_number, order_date_key
)
SELECT CASE WHEN order_date_key < 20230101 THEN 'p_2022' WHEN order_date_key > 20261231 THEN 'p_max'
        ELSE 'p_' || order_date_key // 10000 END AS partition_name,
    count(net_before) AS rows_before, count(*) FILTER (is_sent) AS rows_upserted,
    count(*) AS rows_after, {{total: net_before}} AS net_sales_before,
    {{total: net_after}} AS net_sales_after
FROM keys WHERE net_after IS NOT NULL GROUP BY ALL
