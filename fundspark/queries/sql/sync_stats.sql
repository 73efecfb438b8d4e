WITH reports AS (SELECT * FROM saved_reports),
judged AS MATERIALIZED ${shared/judged_reports}
SELECT run_date,
       count(*) FILTER (NOT incomplete) AS prices_seen,
       count(*) FILTER (prices_reason = 'unregistered') AS prices_unregistered,
       count(*) FILTER (prices_reason IS NULL) AS prices_upserted,
       count(isin) AS returns_seen,
       count(*) FILTER (returns_reason = 'unregistered') AS returns_unregistered,
       count(*) FILTER (returns_reason IS NULL AND NOT known) AS returns_inserted,
       count(*) FILTER (returns_reason IS NULL AND known) AS returns_updated
FROM (SELECT *, isin IN (SELECT isin FROM fund_returns) OR EXISTS (
                    SELECT 1 FROM judged e
                    WHERE e.isin = j.isin AND e.run_date < j.run_date AND e.returns_reason IS NULL
                ) AS known
      FROM judged j)
GROUP BY run_date
