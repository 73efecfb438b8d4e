-- The price table before any load, with one row per key.
SELECT * FROM fund_navs QUALIFY nav_id = max(nav_id) OVER (PARTITION BY isin, nav_date)
