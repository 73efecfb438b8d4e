SELECT scheme_code, nav_date, f.nav, s.nav AS old_nav
FROM ${fetched_prices} f
JOIN ${shared/tracked_codes} USING (scheme_code)
LEFT JOIN ${shared/series} s USING (scheme_code, nav_date)
WHERE from_date <= ${shared/run_date} AND to_date >= ${shared/run_date} - 3650
QUALIFY row_number() OVER (
    PARTITION BY scheme_code, nav_date ORDER BY from_date DESC, response_id DESC, position DESC) = 1
