SELECT scheme_code, year(nav_date)::INTEGER AS calendar_year, count(*) AS return_count,
       min(change) AS worst_day, max(change) AS best_day, stddev_samp(change) AS volatility
FROM (SELECT *, nav / previous_nav - 1 AS change FROM ${shared/positive_steps})
WHERE nav_date - previous_date <= 4
GROUP BY ALL
