WITH series AS MATERIALIZED ${shared/series},
calendar AS (
    SELECT scheme_code,
           unnest(generate_series(min(nav_date), max(nav_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM series
    GROUP BY scheme_code
)
SELECT c.*, nav_date, nav, nav_date < calendar_date AS carried
FROM calendar c ASOF JOIN series s ON s.scheme_code = c.scheme_code AND calendar_date >= nav_date
