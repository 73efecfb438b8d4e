SELECT * FROM ${feed_scan} WHERE scheme_code IS NOT NULL
