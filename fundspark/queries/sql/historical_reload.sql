WITH incoming AS MATERIALIZED ${shared/stored_history_prices},
reloaded AS (
    SELECT * FROM incoming
    UNION ALL
    SELECT isin, nav_date, nav FROM fund_navs WHERE NOT EXISTS (SELECT 1 FROM incoming)
)
SELECT isin, count(b.nav) AS rows_before, count(a.nav) AS rows_after,
       count(*) - count(a.nav) AS rows_lost, min(a.nav_date) AS first_date,
       max(a.nav_date) AS last_date, arg_max(a.nav, a.nav_date) AS last_nav
FROM fund_navs b FULL JOIN reloaded a USING (isin, nav_date)
GROUP BY isin
