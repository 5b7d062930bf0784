WITH points AS (
    SELECT category, quantity AS y, promotion_discount_pct::DOUBLE AS x,
        x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy,
        min(x) OVER product < max(x) OVER product AS varies
    FROM sales_detail
    WHERE quantity > 0 AND product_id NOT IN ('UNKNOWN', 'N/A') AND promotion_id <> 'UNKNOWN'
    WINDOW product AS (PARTITION BY category, product_id)
)
SELECT category, count(*) AS line_count, count(*) FILTER (x > 0) AS promoted_lines,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS raw_slope,
    if(bool_or(varies), sum(dx * dy) / sum(dx * dx), NULL) AS adjusted_slope
FROM points GROUP BY ALL
