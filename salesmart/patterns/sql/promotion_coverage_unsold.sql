WITH listings AS (
    SELECT *, (
        SELECT count(*) FROM dim_date WHERE date_key > 0 AND full_date BETWEEN start_date AND end_date
    ) AS covered_days
    FROM (SELECT DISTINCT trim(COLUMNS(*), ' ') FROM promotion_listing)
    JOIN dim_promotion_scd1 USING (promotion_id)
    WHERE product_id IN (SELECT product_id FROM dim_product_scd2)
        AND store_id IN (SELECT store_id FROM dim_store_scd1)
)
SELECT l.promotion_id, l.product_id, l.store_id, covered_days,
    count(DISTINCT order_date) AS sold_days, covered_days - sold_days AS unsold_days,
    count(*) FILTER (s.promotion_id = l.promotion_id) AS promoted_lines, sold_days = 0 AS is_unsold
FROM listings l LEFT JOIN sales_detail s
    ON s.product_id = l.product_id AND s.store_id = l.store_id AND quantity > 0
    AND order_year > 1900 AND order_date BETWEEN start_date AND end_date
GROUP BY l.promotion_id, l.product_id, l.store_id, covered_days
