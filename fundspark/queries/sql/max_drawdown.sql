WITH falls AS MATERIALIZED (
    SELECT *, max(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS peak,
           nav / peak - 1 AS drawdown
    FROM ${shared/series}
    WHERE nav > 0
),
troughs AS (
    SELECT scheme_code, nav_date AS trough_date, peak AS high FROM falls
    WHERE drawdown < 0
    QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY drawdown, nav_date) = 1
)
SELECT scheme_code, min(drawdown) AS max_drawdown,
       last(nav_date ORDER BY nav, nav_date) FILTER (nav_date < trough_date) AS peak_date,
       trough_date,
       min(nav_date) FILTER (nav_date > trough_date AND nav >= high) AS recovery_date,
       arg_max(drawdown, nav_date) AS current_drawdown
FROM falls LEFT JOIN troughs USING (scheme_code)
GROUP BY scheme_code, trough_date
