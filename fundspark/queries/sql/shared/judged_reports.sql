-- Needs `reports`, with their cells as text.
WITH typed AS (
    SELECT row_id, run_date, isin AS written_isin, $strip(isin) AS isin,
           r.isin IS NULL OR r.nav_date IS NULL OR r.nav IS NULL AS incomplete,
           $date(nav_date) AS nav_date,
           $number(nav) AS nav,
           $number(abs_1m) AS return_1m,
           $number(abs_3m) AS return_3m,
           $number(abs_6m) AS return_6m,
           $number(abs_ytd) AS return_ytd,
           $number(abs_1y) AS return_1y,
           $number(abs_3y) AS return_3y,
           $number(abs_5y) AS return_5y,
           $number(cagr_3y) AS return_3y_carg,
           $number(cagr_5y) AS return_5y_carg,
           $number(cagr_10y) AS return_10y_carg,
           $number(abs_inception) AS return_since_inception,
           $number(cagr_inception) AS return_since_inception_carg
    FROM reports r
)
SELECT *,
       CASE WHEN incomplete THEN 'incomplete'
            WHEN length(isin) < 8 THEN 'bad_isin'
            WHEN isin NOT IN (SELECT isin FROM funds) THEN 'unregistered'
            WHEN nav_date IS NULL THEN 'bad_date'
            WHEN nav IS NULL THEN 'bad_nav'
            WHEN nav < 0 THEN 'out_of_range' END AS prices_reason,
       CASE WHEN isin IS NULL THEN 'incomplete'
            WHEN lower(isin) IN ('', 'nan') THEN 'bad_isin'
            WHEN isin NOT IN (SELECT isin FROM funds) THEN 'unregistered'
            WHEN least(return_1m, return_3m, return_6m, return_ytd, return_1y, return_3y, return_5y)
                 < -100 THEN 'out_of_range' END AS returns_reason
FROM typed
