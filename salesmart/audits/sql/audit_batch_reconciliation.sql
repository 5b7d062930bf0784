WITH standing AS (
    SELECT *,
        lag(content) OVER (PARTITION BY source_object, natural_key ORDER BY load_date) AS previous
    FROM keyed_inputs WHERE stands
)
SELECT source_object, load_date, rows_read, count(content) - count(previous) AS rows_inserted,
    count(*) FILTER (content <> previous) AS rows_updated,
    count(*) FILTER (content = previous) AS rows_unchanged,
    rows_read - rows_rejected - count(content) AS rows_superseded, rows_rejected
FROM staged_loads LEFT JOIN standing USING (source_object, load_date)
GROUP BY source_object, load_date, rows_read, rows_rejected
