SELECT row_id, isin, code AS scheme_code, scheme_name,
       if(code IS NULL, 'no_code', 'no_history') AS reason
FROM (SELECT *, $valid_code(scheme_code) AS code FROM master_list)
WHERE code IS NULL OR code NOT IN (SELECT scheme_code FROM ${shared/series})
