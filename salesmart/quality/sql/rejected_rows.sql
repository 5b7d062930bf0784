SELECT * EXCLUDE (rules, first_broken), first_broken.rule AS reject_rule,
    first_broken.raw AS bad_value
FROM (SELECT *, [r FOR r IN rules IF r.broken][1] AS first_broken FROM judged_rows)
WHERE first_broken.rule IS NOT NULL
