SELECT _loaded_at::DATE AS load_date, {{trim: product_id}} AS product_id,
    {{label: product_name}} AS product_name, {{label: category_name}} AS category,
    {{label: subcategory_name}} AS subcategory, {{label: brand_name}} AS brand,
    {{number: unit_cost}} AS unit_cost, {{number: list_price}} AS list_price,
    {{yes: is_active}} AS is_active, _loaded_at, _load_batch_id, _source_row_num
FROM stg_product
WHERE {{text: product_id}} IS NOT NULL AND {{number: unit_cost}} >= 0
    AND {{number: list_price}} >= 0
