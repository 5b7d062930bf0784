SELECT * FROM (VALUES ('stg_sales_order_line', 1), ('stg_inventory', 1), ('stg_customer', 7),
    ('stg_product', 7), ('stg_store', 31), ('ref_promotion', NULL), ('ref_channel', NULL)
) limits(source_object, max_age)
