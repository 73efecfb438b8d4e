WITH reports AS (SELECT * FROM saved_reports),
sent AS (
    SELECT run_date, isin, nav_date, nav, row_id
    FROM ${shared/judged_reports}
    WHERE prices_reason IS NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY run_date, isin, nav_date)
),
steps AS (
    SELECT sent.*,
           coalesce(lag(sent.nav) OVER (PARTITION BY isin, nav_date ORDER BY run_date), s.nav)
               AS old_nav
    FROM sent LEFT JOIN ${shared/stored_prices} s USING (isin, nav_date)
)
SELECT run_date, isin, nav_date, if(old_nav IS NULL, 'inserted', 'corrected') AS change,
       old_nav, nav, row_id
FROM steps
WHERE old_nav IS DISTINCT FROM nav
