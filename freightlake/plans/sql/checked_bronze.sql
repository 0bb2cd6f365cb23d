SELECT * EXCLUDE (origin) FROM ${checked_rows} WHERE origin = 'bronze'
