SELECT scheme_code, raw_rows, count(nav_date) AS price_count,
       min(nav_date) AS first_date, arg_min(nav, nav_date) AS first_nav,
       max(nav_date) AS last_date, arg_max(nav, nav_date) AS last_nav,
       (${shared/run_date} - max(nav_date))::INTEGER AS days_behind
FROM (SELECT scheme_code, count(*) AS raw_rows FROM price_history GROUP BY scheme_code)
LEFT JOIN ${shared/series} USING (scheme_code)
GROUP BY scheme_code, raw_rows
