WITH held AS MATERIALIZED ${shared/registered_positions}
SELECT a.isin AS isin_a, b.isin AS isin_b, count(*) AS shared_instruments,
       round(sum(least(a.weight, b.weight)), 6) AS overlap
FROM held a JOIN held b ON a.instrument_isin = b.instrument_isin AND a.isin < b.isin
GROUP BY a.isin, b.isin
HAVING overlap >= 50
