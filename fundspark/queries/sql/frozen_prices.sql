WITH numbered AS (
    SELECT *, max(nav_date) OVER (PARTITION BY scheme_code) AS series_end,
           row_number() OVER (PARTITION BY scheme_code ORDER BY nav_date)
           - row_number() OVER (PARTITION BY scheme_code, nav ORDER BY nav_date) AS stretch
    FROM ${shared/series}
)
SELECT scheme_code, min(nav_date) AS first_date, nav, max(nav_date) AS last_date,
       count(*) AS price_count, max(nav_date) = max(series_end) AS ongoing
FROM numbered
GROUP BY scheme_code, nav, stretch
HAVING count(*) >= 5
