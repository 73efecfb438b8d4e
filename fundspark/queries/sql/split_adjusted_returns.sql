WITH jumps AS MATERIALIZED ${price_jumps},
splits AS MATERIALIZED (
    SELECT scheme_code, nav_date AS split_date, if(nav < previous_nav, 1 / n, n) AS factor
    FROM jumps j, unnest([2, 3, 4, 5, 10, 20, 50, 100, 1000]) ratios(n)
    WHERE NOT reverted AND nav_date - previous_date <= 7
      AND greatest(nav, previous_nav) / least(nav, previous_nav) BETWEEN 9 * n / 10 AND 11 * n / 10
      AND NOT EXISTS (SELECT 1 FROM jumps slip
                      WHERE slip.scheme_code = j.scheme_code AND slip.nav_date = j.previous_date
                        AND slip.reverted)
),
series AS MATERIALIZED (
    SELECT p.scheme_code, nav_date, any_value(nav) * coalesce(product(factor), 1) AS nav
    FROM ${shared/series} p
    LEFT JOIN splits s ON s.scheme_code = p.scheme_code AND split_date > nav_date
    GROUP BY p.scheme_code, nav_date
),
entries AS (SELECT * FROM master_list)
SELECT r.*, coalesce(found, 0) AS split_count, last_split_date
FROM ${shared/report} r
LEFT JOIN (SELECT scheme_code, count(*) AS found, max(split_date) AS last_split_date
           FROM splits GROUP BY scheme_code) USING (scheme_code)
