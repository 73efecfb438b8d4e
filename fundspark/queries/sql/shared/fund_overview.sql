-- Needs `prices` and `figures`: the database's price and returns tables.
SELECT isin, coalesce(price_count, 0) AS price_count, nav_date, nav, COLUMNS('^return_'), action
FROM (SELECT isin FROM funds)
LEFT JOIN (SELECT isin, count(*) AS price_count, max(nav_date) AS nav_date,
                  arg_max(nav, nav_date) AS nav
           FROM prices GROUP BY isin) USING (isin)
LEFT JOIN figures USING (isin)
