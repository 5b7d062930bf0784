WITH days (snapshot_date_key, snapshot_date, snapshot_year, snapshot_month, snapshot_year_month) AS (
    SELECT date_key, full_date, year_number, month_number, year_month_number FROM dim_date
)
SELECT * EXCLUDE (clean_rows), quantity_on_hand <= reorder_point AS is_below_reorder_point
FROM fact_inventory_load NATURAL JOIN days NATURAL JOIN product_labels NATURAL JOIN store_labels
