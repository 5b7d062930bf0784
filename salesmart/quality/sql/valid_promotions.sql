SELECT {{trim: promotion_id}} AS promotion_id, {{label: promotion_name}} AS promotion_name,
    {{label: promotion_type}} AS promotion_type,
    coalesce(discount_pct, 0)::DECIMAL(6,4) AS discount_pct, start_date, end_date,
    _loaded_at, _load_batch_id, _source_row_num
FROM ref_promotion
WHERE {{trim: promotion_id}} NOT IN ('', 'UNKNOWN', 'N/A')
    AND coalesce(discount_pct, 0) BETWEEN 0 AND 1 AND start_date <= end_date
