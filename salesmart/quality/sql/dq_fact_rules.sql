SELECT *, records_failed / records_checked AS failure_rate,
    lag(failure_rate) OVER (PARTITION BY rule_name ORDER BY load_date) AS prior_failure_rate
FROM rule_outcomes WHERE target_object IN ('stg_sales_order_line', 'stg_inventory')
