WITH positive AS MATERIALIZED (SELECT * FROM ${shared/series} WHERE nav > 0)
SELECT scheme_code, horizon_years, count(*) AS periods, min(rate) AS worst, avg(rate) AS average,
       max(rate) AS best, count(*) FILTER (lost) AS losing_periods
FROM (SELECT t.scheme_code, horizon_years, t.nav < p.nav AS lost,
             pow(t.nav / p.nav, 365.25::DOUBLE / (t.nav_date - p.nav_date)) - 1 AS rate
      FROM (SELECT *, unnest([1, 3, 5]) AS horizon_years FROM positive) t
      ASOF JOIN positive p ON p.scheme_code = t.scheme_code
                          AND (t.nav_date - to_years(horizon_years))::DATE >= p.nav_date)
GROUP BY scheme_code, horizon_years
