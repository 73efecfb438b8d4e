WITH moves AS MATERIALIZED (
    SELECT isin, fund_type, nav_date,
           nav / lag(nav) OVER (PARTITION BY isin ORDER BY nav_date) - 1 AS change
    FROM fund_navs JOIN funds USING (isin)
    WHERE isfinite(nav) AND nav > 0
),
lives AS (
    SELECT fund_type, min(nav_date) AS born, max(nav_date) AS ended
    FROM moves GROUP BY isin, fund_type
),
dates AS (
    SELECT fund_type, nav_date, priced, count(*) AS members, total / count(*) AS mean_return
    FROM (SELECT fund_type, nav_date, count(*) AS priced, sum(change) AS total
          FROM moves WHERE change IS NOT NULL GROUP BY ALL)
    JOIN lives USING (fund_type)
    WHERE born < nav_date AND nav_date <= ended
    GROUP BY fund_type, nav_date, priced, total
)
SELECT *,
       100 * product(1 + mean_return) OVER (PARTITION BY fund_type ORDER BY nav_date) AS index_level
FROM dates
