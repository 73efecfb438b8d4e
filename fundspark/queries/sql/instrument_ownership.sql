SELECT instrument_isin, count(*) AS fund_count, count(DISTINCT amc_name) AS house_count,
       sum(market_value) FILTER (isfinite(market_value)) AS total_value,
       first(isin ORDER BY market_value DESC, isin) FILTER (isfinite(market_value)) AS top_holder,
       max(market_value) FILTER (isfinite(market_value)) AS top_value
FROM ${shared/registered_positions}
GROUP BY instrument_isin
