-- Needs `incoming`.
SELECT isin, nav_date, coalesce(i.nav, s.nav) AS nav,
       if(s.nav_id IS NULL, TIMESTAMP '2026-06-01 20:00:00', s.created_at) AS created_at,
       if(s.nav_id IS NULL, TIMESTAMP '2026-06-01 20:00:00', s.updated_at) AS updated_at,
       CASE WHEN s.nav_id IS NULL THEN 'inserted'
            WHEN i.nav IS NULL THEN 'untouched'
            ELSE 'updated' END AS action
FROM ${shared/stored_prices} s FULL JOIN incoming i USING (isin, nav_date)
