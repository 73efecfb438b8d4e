-- Needs `series`.
SELECT scheme_code, max(nav_date) AS nav_date, arg_max(nav, nav_date) AS nav
FROM series
GROUP BY scheme_code
