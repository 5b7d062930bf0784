WITH standing AS (
    SELECT order_number, count(*) AS line_count, count(shipped_date) AS shipped_lines,
        min(order_date) AS order_date, min(shipped_date) AS first_ship_date,
        max(shipped_date) AS last_ship_date
    FROM (SELECT * FROM valid_order_lines QUALIFY {{latest: order_number, order_line_number}})
    GROUP BY ALL
), loads AS (
    SELECT order_number, min(load_date) AS first_load_date,
        min(load_date) FILTER (shipped_date IS NOT NULL) AS shipped_load_date,
        max(load_date) AS last_load_date,
        last(order_status ORDER BY _loaded_at, _load_batch_id, _source_row_num) AS order_status
    FROM valid_order_lines GROUP BY ALL
)
SELECT standing.*,
    if(line_count = shipped_lines, last_ship_date - order_date, NULL)::INTEGER AS days_to_ship,
    loads.* EXCLUDE (order_number)
FROM standing JOIN loads USING (order_number)
