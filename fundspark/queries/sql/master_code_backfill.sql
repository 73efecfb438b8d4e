WITH listed AS (
    SELECT isin, arg_max(scheme_code, line_id) AS listed_code
    FROM ${shared/listed_isins}
    WHERE feed_date = ${shared/run_date}
    GROUP BY isin
)
SELECT row_id, isin, coalesce(own_code, listed_code) AS scheme_code, scheme_name,
       CASE WHEN own_code IS NOT NULL THEN 'kept'
            WHEN listed_code IS NOT NULL THEN 'filled'
            ELSE 'unresolved' END AS status
FROM (SELECT *, $valid_code(scheme_code) AS own_code FROM master_list)
LEFT JOIN listed USING (isin)
