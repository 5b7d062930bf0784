SELECT _loaded_at::DATE AS load_date, {{trim: customer_id}} AS customer_id,
    {{label: customer_name}} AS customer_name, {{label: email}} AS email,
    {{label: segment_code}} AS customer_segment, {{label: loyalty_tier}} AS loyalty_tier,
    {{label: city_name}} AS city, {{label: state_province}} AS state_province,
    {{label: country_name}} AS country, {{label: region_name}} AS region,
    {{label: postal_code}} AS postal_code, {{date: signup_date}} AS signup_date,
    _loaded_at, _load_batch_id, _source_row_num
FROM stg_customer
WHERE {{text: customer_id}} IS NOT NULL AND {{date: signup_date}} IS NOT NULL
