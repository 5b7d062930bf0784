WITH loads AS (
    SELECT source_object, load_date, rows_read FROM staged_loads
    UNION ALL SELECT 'ref_promotion', _loaded_at::DATE, count(*) FROM ref_promotion GROUP BY ALL
    UNION ALL SELECT 'ref_channel', _loaded_at::DATE, count(*) FROM ref_channel GROUP BY ALL
), feeds AS (
    SELECT source_object, list(load_date ORDER BY load_date) AS days,
        list(rows_read ORDER BY load_date) AS sizes
    FROM loads WHERE load_date <= DATE '2026-01-05' GROUP BY ALL
)
SELECT source_object, coalesce(len(days), 0) AS load_count, days[-1] AS last_load_date,
    sizes[-1] AS last_load_rows, sizes[-2] AS prior_load_rows,
    list_max([days[n + 1] - days[n] FOR n IN range(1, len(days))])::INTEGER AS longest_pause_days,
    (DATE '2026-01-05' - days[-1])::INTEGER AS days_behind,
    max_age IS NOT NULL AND (days IS NULL OR days_behind > max_age) AS is_overdue
FROM feed_limits LEFT JOIN feeds USING (source_object)
