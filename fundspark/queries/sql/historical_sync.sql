WITH incoming AS ${shared/stored_history_prices}
SELECT * FROM ${shared/upserted_prices}
