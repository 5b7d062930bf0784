SELECT load_date, source_object, reject_rule, count(*) AS rows_rejected, rows_read,
    count(*) / rows_read AS reject_rate
FROM rejected_rows JOIN staged_loads USING (source_object, load_date)
GROUP BY load_date, source_object, reject_rule, rows_read
