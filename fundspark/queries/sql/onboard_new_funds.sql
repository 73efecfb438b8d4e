WITH rebuilt AS MATERIALIZED ${master_from_registry},
codes AS (SELECT DISTINCT scheme_code FROM rebuilt)
SELECT isin, scheme_code, scheme_name, coalesce(prices_before, 0) AS prices_before,
       coalesce(prices_after, 0) AS prices_after, first_date, last_date, last_nav
FROM rebuilt r
LEFT JOIN (SELECT scheme_code, count(*) AS prices_before FROM ${shared/series} GROUP BY 1)
    USING (scheme_code)
LEFT JOIN (SELECT scheme_code, count(*) AS prices_after, min(nav_date) AS first_date,
                  max(nav_date) AS last_date, arg_max(nav, nav_date) AS last_nav
           FROM ${shared/refreshed_store} GROUP BY 1) USING (scheme_code)
WHERE NOT EXISTS (SELECT 1 FROM master_list m WHERE m.isin = r.isin)
QUALIFY line_id = max(line_id) OVER (PARTITION BY isin)
