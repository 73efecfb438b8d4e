-- Needs `codes`.
WITH facts AS (
    SELECT c.scheme_code, s.last_date, q.nav_date AS quote_date, q.nav AS quote_nav,
           ${shared/run_date} AS today
    FROM codes c
    LEFT JOIN (SELECT scheme_code, max(nav_date) AS last_date FROM ${shared/series} GROUP BY 1) s
           ON s.scheme_code = c.scheme_code
    LEFT JOIN (SELECT * FROM ${feed_quotes} WHERE feed_date = ${shared/run_date}) q
           ON q.scheme_code = c.scheme_code
)
SELECT * EXCLUDE (today),
       CASE WHEN quote_date - last_date BETWEEN 1 AND 4 THEN 'append'
            WHEN last_date IS NULL THEN 'full'
            WHEN last_date >= today THEN 'current'
            ELSE 'incremental' END AS route,
       CASE route WHEN 'full' THEN today - 3650
                  WHEN 'incremental' THEN last_date + 1 END AS fetch_from,
       CASE WHEN fetch_from IS NOT NULL THEN today END AS fetch_to
FROM facts
