SELECT isin, scheme_code,
       CASE WHEN isin IS NULL THEN 'incomplete'
            WHEN length(isin) < 8 THEN 'bad_isin'
            WHEN isin NOT IN (SELECT isin FROM funds) THEN 'unregistered'
            WHEN nav < 0 THEN 'out_of_range'
            ELSE 'accepted' END AS outcome,
       count(*) AS prices, min(nav_date) AS first_date, max(nav_date) AS last_date
FROM (SELECT DISTINCT $strip(isin) AS isin, $code(scheme_code) AS scheme_code FROM master_list)
JOIN ${shared/series} USING (scheme_code)
GROUP BY 1, 2, 3
