SELECT * FROM (VALUES ('UNKNOWN', 'Unknown'), ('N/A', 'Not Applicable')) labels(id, label)
