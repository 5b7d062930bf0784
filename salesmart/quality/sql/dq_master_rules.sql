SELECT * FROM rule_outcomes WHERE target_object IN ('stg_store', 'stg_customer', 'stg_product')
