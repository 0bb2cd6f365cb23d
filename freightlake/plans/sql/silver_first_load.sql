SELECT * EXCLUDE (is_valid) FROM ${newest_copies} WHERE is_valid
