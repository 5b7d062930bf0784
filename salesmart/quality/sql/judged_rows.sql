-- Every staged row with its error rules in order of precedence: name, is it broken, raw value.
SELECT 'stg_store' AS source_object, _loaded_at::DATE AS load_date,
    _load_batch_id AS load_batch_id, _source_row_num AS source_row_num,
    [{rule: 'store_id_not_null', broken: {{text: store_id}} IS NULL, raw: store_id}] AS rules
FROM stg_store
UNION ALL
SELECT 'stg_customer', _loaded_at::DATE, _load_batch_id, _source_row_num, [
    {rule: 'customer_id_not_null', broken: {{text: customer_id}} IS NULL, raw: customer_id},
    {rule: 'customer_signup_date_parseable', broken: {{date: signup_date}} IS NULL,
        raw: signup_date}]
FROM stg_customer
UNION ALL
SELECT 'stg_product', _loaded_at::DATE, _load_batch_id, _source_row_num, [
    {rule: 'product_unit_cost_numeric', broken: {{number: unit_cost}} IS NULL, raw: unit_cost},
    {rule: 'product_list_price_numeric', broken: {{number: list_price}} IS NULL, raw: list_price},
    {rule: 'product_list_price_non_negative', broken: {{number: list_price}} < 0, raw: list_price},
    {rule: 'product_unit_cost_non_negative', broken: {{number: unit_cost}} < 0, raw: unit_cost},
    {rule: 'product_id_not_null', broken: {{text: product_id}} IS NULL, raw: product_id}]
FROM stg_product
UNION ALL
SELECT 'stg_sales_order_line', _loaded_at::DATE, _load_batch_id, _source_row_num, [
    {rule: 'orderline_quantity_numeric', broken: {{integer: quantity}} IS NULL, raw: quantity},
    {rule: 'orderline_quantity_non_zero', broken: {{integer: quantity}} = 0, raw: quantity},
    {rule: 'orderline_ordered_at_parseable',
        broken: {{date: left(trim(ordered_at, ' '), 10)}} IS NULL, raw: ordered_at},
    {rule: 'orderline_unit_price_numeric', broken: {{number: unit_price}} IS NULL, raw: unit_price},
    {rule: 'orderline_unit_price_non_negative', broken: {{number: unit_price}} < 0,
        raw: unit_price},
    {rule: 'orderline_order_number_not_null', broken: {{text: order_number}} IS NULL,
        raw: order_number},
    {rule: 'orderline_line_number_positive',
        broken: coalesce({{integer: order_line_number}}, 0) NOT BETWEEN 1 AND 32767,
        raw: order_line_number}]
FROM stg_sales_order_line
UNION ALL
SELECT 'stg_inventory', _loaded_at::DATE, _load_batch_id, _source_row_num, [
    {rule: 'inventory_quantity_on_hand_non_negative',
        broken: coalesce({{integer: quantity_on_hand}}, -1) < 0, raw: quantity_on_hand},
    {rule: 'inventory_snapshot_date_parseable', broken: {{date: snapshot_date}} IS NULL,
        raw: snapshot_date}]
FROM stg_inventory
