SELECT _loaded_at::DATE AS load_date, {{trim: store_id}} AS store_id,
    {{label: store_name}} AS store_name, {{label: store_type}} AS store_type,
    {{label: city_name}} AS city, {{label: state_province}} AS state_province,
    {{label: country_name}} AS country, {{label: region_name}} AS region,
    {{unsigned_integer: square_feet}} AS square_feet,
    coalesce({{date: opened_date}}, DATE '1900-01-01') AS opened_date,
    _loaded_at, _load_batch_id, _source_row_num
FROM stg_store
WHERE {{text: store_id}} IS NOT NULL
