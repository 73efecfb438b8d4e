WITH series AS MATERIALIZED ${shared/series},
anchors AS (
    SELECT * FROM series
    QUALIFY nav_date = max(nav_date) OVER (PARTITION BY scheme_code, last_day(nav_date))
)
SELECT scheme_code, last_day(nav_date) AS month_end, * EXCLUDE (scheme_code)
FROM ${shared/measures}
