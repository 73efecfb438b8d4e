WITH RECURSIVE listed AS (SELECT DISTINCT scheme_code, isin FROM ${shared/listed_isins}),
reach(scheme_code, relative) AS (
    SELECT scheme_code, scheme_code FROM ${shared/data_lines}
    UNION
    SELECT r.scheme_code, b.scheme_code
    FROM reach r JOIN listed a ON a.scheme_code = r.relative JOIN listed b ON b.isin = a.isin
)
SELECT r.scheme_code, min(relative) AS family_code, count(DISTINCT relative) AS family_size,
       count(DISTINCT isin) AS family_isins
FROM reach r LEFT JOIN listed l ON l.scheme_code = r.relative
GROUP BY r.scheme_code
