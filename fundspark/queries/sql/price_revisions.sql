SELECT scheme_code, nav_date, count(*) AS deliveries, count(*) FILTER (nav <> earlier) AS changes,
       arg_min(nav, arrival_id) AS first_nav, arg_max(nav, arrival_id) AS final_nav,
       min(nav) AS low_nav, max(nav) AS high_nav
FROM (SELECT *, lag(nav) OVER (PARTITION BY scheme_code, nav_date ORDER BY arrival_id) AS earlier
      FROM price_history
      WHERE nav_date IS NOT NULL AND isfinite(nav))
GROUP BY scheme_code, nav_date
HAVING changes > 0
