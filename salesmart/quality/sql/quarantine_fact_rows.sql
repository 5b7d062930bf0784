SELECT * FROM rejected_rows WHERE source_object IN ('stg_sales_order_line', 'stg_inventory')
