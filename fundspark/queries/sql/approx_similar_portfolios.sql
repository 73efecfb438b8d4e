WITH held AS MATERIALIZED ${shared/registered_positions}
SELECT a.isin AS isin_a, b.isin AS isin_b,
       count(*) / (a.fund_size + b.fund_size - count(*)) AS similarity
FROM held a JOIN held b ON a.instrument_isin = b.instrument_isin AND a.isin < b.isin
GROUP BY a.isin, b.isin, a.fund_size, b.fund_size
HAVING similarity >= 0.5
