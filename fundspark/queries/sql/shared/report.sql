-- Needs `series` and `entries`.
WITH anchors AS ${shared/last_prices}
SELECT e.row_id, m.* EXCLUDE (scheme_code), e.isin, e.scheme_name, m.scheme_code
FROM entries e
JOIN ${shared/measures} m ON m.scheme_code = $code(e.scheme_code)
