-- The logarithm of the growth factor is found by bisection.
WITH RECURSIVE bought AS (
    SELECT *, max(nav_date) OVER scheme AS last_date, arg_max(nav, nav_date) OVER scheme AS last_nav
    FROM ${shared/series}
    WHERE nav > 0
    WINDOW scheme AS (PARTITION BY scheme_code)
    QUALIFY nav_date = min(nav_date) OVER (PARTITION BY scheme_code, last_day(nav_date))
),
plans AS MATERIALIZED (
    SELECT scheme_code, count(*) AS instalments, last_date, last_nav * sum(1 / nav) AS final_value,
           list((last_date - nav_date) / 365.25::DOUBLE) AS ages
    FROM bought
    GROUP BY scheme_code, last_date, last_nav
    HAVING instalments >= 12
),
halving(scheme_code, middle, stride) AS (
    SELECT scheme_code, 0::DOUBLE, 512::DOUBLE FROM plans
    UNION ALL
    SELECT scheme_code,
           middle + if(list_sum([exp(least(middle * t, 600)) FOR t IN ages]) < final_value,
                       stride, -stride),
           stride / 2
    FROM halving JOIN plans USING (scheme_code)
    WHERE stride > 1e-14
)
SELECT scheme_code, instalments, last_date AS nav_date, final_value, exp(middle) AS growth_factor
FROM halving JOIN plans USING (scheme_code)
WHERE stride <= 1e-14
