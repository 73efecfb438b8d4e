WITH prices AS (SELECT * FROM fund_navs WHERE isfinite(nav)),
yearly AS (
    SELECT l.isin, l.nav_date, l.nav / nullif(p.nav, 0) - 1 AS return_1y
    FROM (SELECT * FROM prices QUALIFY nav_date = max(nav_date) OVER (PARTITION BY isin)) l
    ASOF JOIN prices p ON p.isin = l.isin AND (l.nav_date - INTERVAL 1 YEAR)::DATE >= p.nav_date
)
SELECT isin, fund_type, fund_subtype, nav_date, return_1y,
       rank() OVER (PARTITION BY fund_type, fund_subtype ORDER BY return_1y DESC) AS peer_rank,
       count(*) OVER peers AS peer_count, median(return_1y) OVER peers AS peer_median
FROM yearly JOIN funds USING (isin)
WHERE return_1y IS NOT NULL
WINDOW peers AS (PARTITION BY fund_type, fund_subtype)
