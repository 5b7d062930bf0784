SELECT * FROM rejected_rows WHERE source_object IN ('stg_store', 'stg_customer', 'stg_product')
