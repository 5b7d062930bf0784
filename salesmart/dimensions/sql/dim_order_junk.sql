WITH allowed AS (
    SELECT {{trim: flag_name}} AS flag, {{text: flag_value}} AS value FROM ref_order_flag
    WHERE value IS NOT NULL
)
SELECT s.value AS order_status, p.value AS payment_method, h.value AS shipping_priority,
    unnest([false, true]) AS is_gift
FROM allowed s, allowed p, allowed h
WHERE s.flag = 'order_status' AND p.flag = 'payment_method' AND h.flag = 'shipping_priority'
UNION VALUES ('Unknown', 'Unknown', 'Unknown', false),
    ('Not Applicable', 'Not Applicable', 'Not Applicable', false)
