WITH openings AS (
    SELECT product_id, load_date FROM clean_products WHERE product_id NOT IN ('UNKNOWN', 'N/A')
    QUALIFY coalesce([unit_cost, list_price]
        <> lag([unit_cost, list_price]) OVER (PARTITION BY product_id ORDER BY load_date), true)
), periods AS (
    SELECT product_id, (row_number() OVER history)::INTEGER AS version_number,
        if(load_date = (SELECT min(_loaded_at)::DATE FROM stg_product),
            DATE '1900-01-01', load_date) AS valid_from,
        coalesce(lead(load_date) OVER history - 1, DATE '9999-12-31') AS valid_to
    FROM openings WINDOW history AS (PARTITION BY product_id ORDER BY load_date)
)
SELECT product_id, version_number, product_name, category, subcategory, brand, unit_cost,
    list_price, is_active, valid_from, valid_to, valid_to = DATE '9999-12-31' AS is_current
FROM periods JOIN clean_products USING (product_id)
WHERE load_date <= valid_to
QUALIFY load_date = max(load_date) OVER (PARTITION BY product_id, version_number)
