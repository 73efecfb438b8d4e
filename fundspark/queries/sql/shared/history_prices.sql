-- Needs `series` and `entries`.
SELECT f.isin, s.nav_date, s.nav
FROM entries e
JOIN funds f ON f.isin = $strip(e.isin)
JOIN series s ON s.scheme_code = $code(e.scheme_code)
WHERE length(f.isin) >= 8 AND s.nav >= 0
QUALIFY row_number() OVER (PARTITION BY f.isin, s.nav_date ORDER BY e.row_id DESC) = 1
