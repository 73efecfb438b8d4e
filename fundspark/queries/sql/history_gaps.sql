WITH series AS MATERIALIZED ${shared/series},
lives AS (SELECT min(nav_date) AS born, max(nav_date) AS ended FROM series GROUP BY scheme_code),
market AS (
    SELECT nav_date AS market_day
    FROM (SELECT nav_date, count(*) AS priced FROM series GROUP BY nav_date)
    WHERE 2 * priced > (SELECT count(*) FROM lives WHERE nav_date BETWEEN born AND ended)
)
SELECT scheme_code, before_date, after_date, count(*) AS missed_days
FROM (SELECT scheme_code, nav_date AS before_date,
             lead(nav_date) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS after_date
      FROM series)
JOIN market ON before_date < market_day AND market_day < after_date
GROUP BY ALL
