SELECT * EXCLUDE (age) FROM stockout_cases WHERE age BETWEEN 7 AND 13
