SELECT snapshot_date, product_id, store_id, quantity_on_hand, EXISTS (
    SELECT * FROM tracked_positions later
    WHERE later.product_id = c.product_id AND later.store_id = c.store_id AND later.is_stockout
        AND later.snapshot_date - c.snapshot_date BETWEEN 1 AND 7
) AS runs_out, (SELECT max(snapshot_date) FROM tracked_positions) - snapshot_date AS age
FROM tracked_positions c WHERE quantity_on_hand > 0
