SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS full_date,
    year(d)::INTEGER AS year_number, quarter(d)::INTEGER AS quarter_number,
    month(d)::INTEGER AS month_number, monthname(d) AS month_name, day(d)::INTEGER AS day_of_month,
    dayname(d) AS day_name, strftime(d, '%Y%m')::INTEGER AS year_month_number,
    isodow(d) > 5 AS is_weekend,
    strftime(d - INTERVAL 1 YEAR, '%Y%m%d')::INTEGER AS prior_year_date_key
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(d)
UNION ALL VALUES
    (-1, DATE '1900-01-01', 1900, 0, 0, 'Unknown', 0, 'Unknown', 190001, false, -1),
    (0, DATE '1900-01-02', 1900, 0, 0, 'Not Applicable', 0, 'Not Applicable', 190001, false, 0)
