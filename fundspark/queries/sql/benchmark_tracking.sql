WITH prices AS (SELECT * FROM fund_navs WHERE isfinite(nav) AND nav > 0),
paired AS (
    SELECT s.isin, s.benchmark_isin, f.nav_date, f.nav, b.nav AS level,
           f.nav / lag(f.nav) OVER dates - 1 AS own, b.nav / lag(b.nav) OVER dates - 1 AS market
    FROM ${shared/latest_factsheets} s
    JOIN prices f ON f.isin = s.isin
    JOIN prices b ON b.isin = s.benchmark_isin AND b.nav_date = f.nav_date
    WHERE s.isin <> s.benchmark_isin
    WINDOW dates AS (PARTITION BY s.isin ORDER BY f.nav_date)
)
SELECT isin, benchmark_isin, count(*) - 1 AS periods,
       arg_max(nav, nav_date) / arg_min(nav, nav_date)
           - arg_max(level, nav_date) / arg_min(level, nav_date) AS excess_return,
       covar_samp(own, market) / nullif(var_samp(market), 0) AS beta,
       stddev_samp(own - market) AS tracking_error
FROM paired
GROUP BY isin, benchmark_isin
HAVING periods >= 2
