WITH RECURSIVE prices AS MATERIALIZED (
    SELECT coalesce(family_code, scheme_code) AS family_code, scheme_code, nav_date, nav
    FROM ${shared/series} LEFT JOIN ${scheme_lineage} USING (scheme_code)
    WHERE nav > 0
),
members AS MATERIALIZED (
    SELECT family_code, scheme_code, min(nav_date) AS first_date, arg_min(nav, nav_date) AS first_nav,
           row_number() OVER (PARTITION BY family_code
                              ORDER BY max(nav_date) DESC, min(nav_date) DESC, scheme_code DESC) AS turn
    FROM prices
    GROUP BY family_code, scheme_code
),
-- After each turn, the joined series starts on `start_date` with `start_nav`.
steps(family_code, turn, scheme_code, cut, factor, start_date, start_nav) AS (
    SELECT family_code, turn, scheme_code, 'infinity'::DATE, 1::DOUBLE, first_date, first_nav
    FROM members WHERE turn = 1
    UNION ALL
    SELECT family_code, turn, scheme_code, start_date, scale, least(first_date, start_date),
           if(first_date < start_date, first_nav * scale, start_nav)
    FROM (SELECT m.*, s.start_date, s.start_nav,
                 s.start_nav / (SELECT arg_max(nav, nav_date) FROM prices p
                                WHERE p.scheme_code = m.scheme_code AND nav_date <= s.start_date) AS scale
          FROM steps s JOIN members m ON m.family_code = s.family_code AND m.turn = s.turn + 1)
)
SELECT family_code, nav_date, nav * factor AS nav, scheme_code, nav AS source_nav, factor
FROM prices JOIN steps USING (family_code, scheme_code)
WHERE nav_date < cut
