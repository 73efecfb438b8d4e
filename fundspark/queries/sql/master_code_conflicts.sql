SELECT row_id, l.isin, $valid_code(m.scheme_code) AS scheme_code, scheme_name,
       l.scheme_code AS listed_code, last_seen
FROM master_list m JOIN ${isin_code_map} l ON l.isin = $strip(m.isin)
WHERE l.scheme_code <> $valid_code(m.scheme_code)
