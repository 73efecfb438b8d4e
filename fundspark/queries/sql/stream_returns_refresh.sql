SELECT f.isin, r.scheme_code, r.* EXCLUDE (row_id, isin, scheme_name, scheme_code)
FROM ${returns_report} r JOIN funds f ON f.isin = $strip(r.isin)
QUALIFY row_id = max(row_id) OVER (PARTITION BY f.isin)
