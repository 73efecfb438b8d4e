SELECT *, row_number() OVER (PARTITION BY scheme_code ORDER BY nav_date) AS position
FROM (SELECT scheme_code, nav_date, nav, arrival_id, count(*) OVER same AS versions
      FROM price_history
      WHERE nav_date IS NOT NULL AND isfinite(nav)
      WINDOW same AS (PARTITION BY scheme_code, nav_date)
      QUALIFY arrival_id = max(arrival_id) OVER same)
