-- One price per scheme and date.
SELECT scheme_code, nav_date, nav
FROM price_history
WHERE nav_date IS NOT NULL AND isfinite(nav)
QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY scheme_code, nav_date)
