-- Needs `reports`, and `kept`: the returns table before the load.
WITH loaded AS (
    SELECT isin, COLUMNS('^return_')
    FROM ${shared/judged_reports}
    WHERE returns_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY run_date DESC, row_id DESC) = 1
)
SELECT l.*, TIMESTAMP '2026-06-01 20:00:00' AS last_updated,
       if(k.isin IS NULL, TIMESTAMP '2026-06-01 20:00:00', k.created_at) AS created_at,
       if(k.isin IS NULL, 'inserted', 'updated') AS action
FROM loaded l LEFT JOIN kept k ON k.isin = l.isin
UNION ALL BY NAME
SELECT *, 'untouched' AS action FROM kept WHERE isin NOT IN (SELECT isin FROM loaded)
