WITH master_ids AS (
    SELECT 'customer' AS feed, _loaded_at::DATE AS day, {{text: customer_id}} AS id, count(*) AS n
    FROM stg_customer GROUP BY ALL
    UNION ALL
    SELECT 'product', _loaded_at::DATE, {{text: product_id}}, count(*) FROM stg_product GROUP BY ALL
), failures AS (
    SELECT source_object, load_date, r.rule AS rule_name, 'ERROR' AS severity,
        count(*) FILTER (r.broken) AS records_failed
    FROM (SELECT source_object, load_date, unnest(rules) AS r FROM judged_rows) GROUP BY ALL
    UNION ALL
    SELECT 'stg_store', _loaded_at::DATE, 'store_square_feet_numeric', 'WARN',
        count(*) FILTER ({{integer: square_feet}} IS NULL OR contains(square_feet, '-'))
    FROM stg_store GROUP BY ALL
    UNION ALL
    SELECT 'stg_store', _loaded_at::DATE, 'store_region_not_null', 'WARN',
        count(*) - count({{text: region_name}})
    FROM stg_store GROUP BY ALL
    UNION ALL
    SELECT 'stg_' || feed, day, feed || '_id_unique', 'WARN', count(id) FILTER (n > 1)
    FROM master_ids GROUP BY ALL
)
SELECT load_date, rule_name,
    CASE WHEN rule_name LIKE '%not_null' THEN 'NOT_NULL'
        WHEN rule_name LIKE '%unique' THEN 'UNIQUE' ELSE 'RANGE' END AS rule_type,
    source_object AS target_object, severity, rows_read AS records_checked, records_failed,
    records_failed = 0 AS is_passed
FROM failures JOIN staged_loads USING (source_object, load_date)
