SELECT * EXCLUDE (is_flagged) FROM screened WHERE NOT is_flagged
