WITH arrivals AS (
    SELECT scheme_code, if(isfinite(nav), nav_date, NULL) AS dated,
           max(dated) OVER (PARTITION BY scheme_code ORDER BY arrival_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM price_history
)
SELECT scheme_code,
       count(dated) FILTER (newest IS NULL OR dated > newest) AS advanced,
       count(*) FILTER (dated = newest) AS repeated,
       count(*) FILTER (dated < newest) AS late,
       count(*) - count(dated) AS unusable,
       coalesce(max(newest - dated) FILTER (dated < newest), 0)::INTEGER AS max_days_late,
       max(dated) AS last_date
FROM arrivals
GROUP BY scheme_code
