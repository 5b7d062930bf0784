WITH days AS (
    SELECT unnest(generate_series(min(load_date), DATE '2026-01-05', INTERVAL 1 DAY))::DATE AS day
    FROM staged_loads
), judged AS (
    SELECT f.source_object, day, unnest(['stale', 'rejects']) AS alert_type,
        unnest([coalesce(day - load_date > max_age, true), 100 * rows_rejected > rows_read]) AS holds
    FROM (SELECT * FROM feed_limits, days WHERE max_age IS NOT NULL) f
    ASOF LEFT JOIN staged_loads l ON l.source_object = f.source_object AND day >= load_date
), numbered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY source_object, alert_type ORDER BY day))::INTEGER
        AS run
    FROM judged WHERE holds
)
SELECT source_object, alert_type, min(day) AS first_day, max(day) AS last_day,
    count(*)::INTEGER AS alert_days, max(day) = DATE '2026-01-05' AS is_open
FROM numbered GROUP BY source_object, alert_type, run
