WITH outs AS (
    SELECT product_id, store_id, snapshot_date AS day FROM tracked_positions WHERE is_stockout
), starts AS (
    SELECT * FROM outs EXCEPT SELECT product_id, store_id, day + 1 FROM outs
), ends AS (
    SELECT * FROM outs EXCEPT SELECT product_id, store_id, day - 1 FROM outs
), spells AS (
    SELECT product_id, store_id, s.day AS start_date, min(e.day) AS end_date
    FROM starts s JOIN ends e USING (product_id, store_id) WHERE e.day >= s.day GROUP BY ALL
)
SELECT s.*, (end_date - start_date + 1)::INTEGER AS spell_days,
    t.snapshot_date IS NOT NULL AS is_restocked,
    sum(if(order_date BETWEEN start_date - 7 AND start_date - 1, quantity, 0))::BIGINT
        AS units_week_before,
    sum(if(order_date BETWEEN start_date AND end_date, quantity, 0))::BIGINT AS units_during
FROM spells s LEFT JOIN sales_detail USING (product_id, store_id)
LEFT JOIN tracked_positions t
    ON t.product_id = s.product_id AND t.store_id = s.store_id AND snapshot_date = end_date + 1
GROUP BY ALL
