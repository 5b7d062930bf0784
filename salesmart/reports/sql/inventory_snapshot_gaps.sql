WITH numbered AS (
    SELECT product_id, store_id, snapshot_date AS day, quantity_on_hand,
        row_number() OVER (PARTITION BY product_id, store_id ORDER BY snapshot_date) AS n,
        max(snapshot_date) OVER () AS last_day
    FROM tracked_positions
)
SELECT a.product_id, a.store_id, a.day + 1 AS gap_start, coalesce(b.day - 1, a.last_day) AS gap_end,
    (gap_end - gap_start + 1)::INTEGER AS missing_days, a.quantity_on_hand AS last_quantity_on_hand,
    b.day IS NULL AS is_open
FROM numbered a
LEFT JOIN numbered b ON b.product_id = a.product_id AND b.store_id = a.store_id AND b.n = a.n + 1
WHERE missing_days > 0
