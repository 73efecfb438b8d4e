-- Needs `reports`.
SELECT isin, nav_date, nav
FROM ${shared/judged_reports}
WHERE prices_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY isin, nav_date ORDER BY run_date DESC, row_id DESC) = 1
