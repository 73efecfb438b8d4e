SELECT scheme_code, scheme_code || '.csv' AS path, price_count AS row_count,
       first_date, first_nav, last_date, last_nav
FROM ${series_freshness}
WHERE price_count > 0 AND regexp_full_match(scheme_code, '[0-9]+')
