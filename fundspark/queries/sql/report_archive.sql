SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY row_id) AS position,
       $date(nav_date) AS nav_date,
       $number(nav) AS nav,
       $number(abs_1d) AS abs_1d,
       $number(abs_1m) AS abs_1m,
       $number(abs_3m) AS abs_3m,
       $number(abs_6m) AS abs_6m,
       $number(abs_ytd) AS abs_ytd,
       $number(abs_1y) AS abs_1y,
       $number(cagr_1y) AS cagr_1y,
       $number(abs_2y) AS abs_2y,
       $number(cagr_2y) AS cagr_2y,
       $number(abs_3y) AS abs_3y,
       $number(cagr_3y) AS cagr_3y,
       $number(abs_5y) AS abs_5y,
       $number(cagr_5y) AS cagr_5y,
       $number(abs_10y) AS abs_10y,
       $number(cagr_10y) AS cagr_10y,
       $number(abs_inception) AS abs_inception,
       $number(cagr_inception) AS cagr_inception,
       nullif(isin, '') AS isin,
       nullif(scheme_name, '') AS scheme_name,
       $valid_code(scheme_code) AS scheme_code
FROM saved_reports
