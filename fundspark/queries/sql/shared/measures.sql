-- Needs `series` and `anchors`.
SELECT scheme_code, nav_date, nav,
       max(abs_return) FILTER (horizon = '1D') AS abs_1d,
       max(abs_return) FILTER (horizon = '1M') AS abs_1m,
       max(abs_return) FILTER (horizon = '3M') AS abs_3m,
       max(abs_return) FILTER (horizon = '6M') AS abs_6m,
       max(abs_return) FILTER (horizon = 'YTD') AS abs_ytd,
       max(abs_return) FILTER (horizon = '1Y') AS abs_1y,
       max(cagr) FILTER (horizon = '1Y') AS cagr_1y,
       max(abs_return) FILTER (horizon = '2Y') AS abs_2y,
       max(cagr) FILTER (horizon = '2Y') AS cagr_2y,
       max(abs_return) FILTER (horizon = '3Y') AS abs_3y,
       max(cagr) FILTER (horizon = '3Y') AS cagr_3y,
       max(abs_return) FILTER (horizon = '5Y') AS abs_5y,
       max(cagr) FILTER (horizon = '5Y') AS cagr_5y,
       max(abs_return) FILTER (horizon = '10Y') AS abs_10y,
       max(cagr) FILTER (horizon = '10Y') AS cagr_10y,
       max(abs_return) FILTER (horizon = 'Inception') AS abs_inception,
       max(cagr) FILTER (horizon = 'Inception') AS cagr_inception
FROM ${shared/lookbacks}
GROUP BY scheme_code, nav_date, nav
