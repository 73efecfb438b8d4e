-- The positive prices of each series, with their neighbours.
SELECT *, lag(nav_date) OVER dates AS previous_date, lag(nav) OVER dates AS previous_nav,
       lead(nav) OVER dates AS next_nav
FROM ${shared/series}
WHERE nav > 0
WINDOW dates AS (PARTITION BY scheme_code ORDER BY nav_date)
