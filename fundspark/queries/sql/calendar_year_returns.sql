WITH series AS MATERIALIZED ${shared/series}
SELECT y.scheme_code, calendar_year, price_count, s.nav_date AS start_date, s.nav AS start_nav,
       end_date, end_nav, end_nav / nullif(s.nav, 0) - 1 AS year_return
FROM (SELECT scheme_code, year(nav_date)::INTEGER AS calendar_year, count(*) AS price_count,
             max(nav_date) AS end_date, arg_max(nav, nav_date) AS end_nav
      FROM series GROUP BY ALL) y
ASOF LEFT JOIN series s
    ON s.scheme_code = y.scheme_code AND make_date(calendar_year - 1, 12, 31) >= s.nav_date
