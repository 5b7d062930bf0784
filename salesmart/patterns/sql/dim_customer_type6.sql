SELECT v.customer_id, v.version_number, v.valid_from, v.valid_to, v.loyalty_tier,
    arg_max(o.loyalty_tier, o.version_number)
        FILTER (o.version_number < v.version_number AND o.loyalty_tier <> v.loyalty_tier)
        AS prior_loyalty_tier,
    min(o.loyalty_tier) FILTER (o.is_current) AS current_loyalty_tier, v.region,
    arg_max(o.region, o.version_number)
        FILTER (o.version_number < v.version_number AND o.region <> v.region) AS prior_region,
    min(o.region) FILTER (o.is_current) AS current_region
FROM dim_customer_scd2 v JOIN dim_customer_scd2 o USING (customer_id) GROUP BY ALL
