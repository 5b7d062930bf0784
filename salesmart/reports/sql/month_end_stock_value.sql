WITH months AS (
    SELECT snapshot_year_month, max(snapshot_date) AS closing_date,
        count(DISTINCT snapshot_date) AS days
    FROM inventory_detail WHERE snapshot_date_key > 0 GROUP BY ALL
)
SELECT snapshot_year_month, store_region, category, closing_date,
    sum(if(snapshot_date = closing_date, quantity_on_hand, 0))::BIGINT AS closing_units,
    {{total: if(snapshot_date = closing_date, inventory_value_amount, 0)}} AS closing_value,
    {{quotient: sum(inventory_value_amount); min(days); 2}} AS avg_daily_value
FROM inventory_detail JOIN months USING (snapshot_year_month) GROUP BY ALL
