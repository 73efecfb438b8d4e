WITH api_responses AS (SELECT * FROM retry_responses),
requests AS (
    SELECT scheme_code, from_date + skipped AS from_date,
           least(o.from_date + skipped + 1818, to_date) AS to_date
    FROM (SELECT *, unnest(range(0, to_date - from_date + 1, 1819))::INTEGER AS skipped
          FROM ${open_date_ranges}) o
),
answered AS MATERIALIZED ${shared/replayed},
effects AS (
    SELECT scheme_code, from_date, count(*) FILTER (s.nav IS NULL) AS added,
           count(*) FILTER (s.nav <> p.nav) AS changed, sum(p.nav) AS total
    FROM (SELECT scheme_code, from_date, unnest(prices, recursive := true) FROM answered) p
    LEFT JOIN ${shared/series} s USING (scheme_code, nav_date)
    GROUP BY scheme_code, from_date
)
SELECT scheme_code, from_date, to_date, attempts, succeeded, response_id,
       coalesce(added, 0) AS prices_added, coalesce(changed, 0) AS prices_changed,
       coalesce(total, 0) AS nav_sum
FROM answered LEFT JOIN effects USING (scheme_code, from_date)
