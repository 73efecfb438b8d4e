SELECT isin, count(*) FILTER (e.nav = s.nav) AS matching,
       count(*) FILTER (e.nav <> s.nav) AS differing,
       count(*) - count(s.nav) AS missing, count(*) - count(e.nav) AS extra,
       min(nav_date) FILTER (e.nav IS DISTINCT FROM s.nav) AS first_problem
FROM ${shared/stored_history_prices} e FULL JOIN fund_navs s USING (isin, nav_date)
GROUP BY isin
