-- Needs `series`, and `anchors`: the prices from which to look back.
WITH starts AS (SELECT scheme_code, min(nav_date) AS first_date FROM series GROUP BY scheme_code),
horizons(horizon, months) AS (
    VALUES ('1D', NULL), ('1M', 1), ('3M', 3), ('6M', 6), ('YTD', NULL), ('1Y', 12), ('2Y', 24),
           ('3Y', 36), ('5Y', 60), ('10Y', 120), ('Inception', NULL)
),
targets AS (
    SELECT *, CASE horizon WHEN '1D' THEN nav_date - 1
                           WHEN 'YTD' THEN make_date(year(nav_date) - 1, 12, 31)
                           WHEN 'Inception' THEN first_date
                           ELSE (nav_date - to_months(months))::DATE END AS target_date
    FROM anchors JOIN starts USING (scheme_code), horizons
),
found AS (
    SELECT t.*, p.nav_date AS past_date, p.nav AS past_nav, t.nav / nullif(p.nav, 0) AS ratio,
           t.nav_date - p.nav_date AS elapsed
    FROM targets t
    ASOF JOIN series p ON p.scheme_code = t.scheme_code AND t.target_date >= p.nav_date
)
SELECT scheme_code, horizon, nav_date, nav, target_date, past_date, past_nav,
       ratio - 1 AS abs_return,
       CASE WHEN horizon = 'Inception' AND elapsed < 366 THEN ratio - 1
            WHEN (horizon = 'Inception' OR months >= 12) AND ratio >= 0
            THEN pow(ratio, 365.25::DOUBLE / elapsed) - 1 END AS cagr
FROM found
