WITH RECURSIVE quotes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY scheme_code ORDER BY feed_date) AS turn
    FROM ${feed_quotes} JOIN ${shared/tracked_codes} USING (scheme_code)
),
states(scheme_code, turn, previous_date) AS (
    SELECT scheme_code, turn, last_date
    FROM quotes LEFT JOIN ${series_freshness} USING (scheme_code)
    WHERE turn = 1
    UNION ALL
    SELECT scheme_code, turn + 1,
           if(nav_date - previous_date BETWEEN 1 AND 4, nav_date, previous_date)
    FROM states JOIN quotes USING (scheme_code, turn)
)
SELECT feed_date, scheme_code, nav_date, nav, previous_date,
       CASE WHEN nav_date <= previous_date THEN 'late'
            WHEN nav_date <= previous_date + 4 THEN 'append'
            ELSE 'backfill' END AS action
FROM quotes JOIN states USING (scheme_code, turn)
