WITH loads AS (
    SELECT *, [store_name, store_type, city, state_province, country, region,
        square_feet::VARCHAR, opened_date::VARCHAR] AS content,
        lag(content) OVER (PARTITION BY store_id ORDER BY load_date) AS previous
    FROM clean_stores WHERE store_id NOT IN ('UNKNOWN', 'N/A')
)
SELECT * EXCLUDE (load_date, content, previous), min(load_date) OVER store AS first_load_date,
    max(if(content = previous, NULL, load_date)) OVER store AS last_changed_date
FROM loads
WINDOW store AS (PARTITION BY store_id)
QUALIFY load_date = max(load_date) OVER store
