SELECT DISTINCT scheme_code FROM ${master_code_backfill} WHERE scheme_code IS NOT NULL
