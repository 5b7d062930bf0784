SELECT source_object, load_date, count(*) AS rows_read,
    count(*) FILTER (len([r FOR r IN rules IF r.broken]) > 0) AS rows_rejected
FROM judged_rows GROUP BY ALL
